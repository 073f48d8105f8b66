"""Writing the thirteen staging tables as folders of headerless CSV parts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tunegraph.schema import STAGING_ORDER
from tunegraph.sinks import fs
from tunegraph.sinks.csv import write_options


def write_staging(tables, out_dir: str) -> None:
    """One folder per staging table under ``out_dir``; an existing folder is refused.

    Parts are written in parallel, compressed by gzip and quoted where needed, so
    commas, quotes and newlines in titles survive.  ``replace_staging`` takes the place of earlier output.
    """
    for name in STAGING_ORDER:
        df: DataFrame = tables[name]
        df.write.mode("errorifexists").options(**write_options(df)).option("header", "false").option("compression", "gzip").csv(
            f"{out_dir}/{name}")


class Replacement:
    """New folders that are written aside, within ``out_dir``, and put in place once all are complete.

    What they replace is kept in a folder ``replaced-...`` of the same run;
    everything else in ``out_dir`` stays as it is.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir, self.run = spark, out_dir.rstrip("/"), uuid.uuid4().hex[:12]
        self.aside = f"{self.out_dir}/new-{self.run}"

    def folder(self, name: str) -> str:
        return f"{self.aside}/{name}"

    def swap_in(self, names: list[str]) -> None:
        """Put the folders of these names in place; after a stop midway, another run completes the change."""
        for name in names:
            if fs.exists(self.spark, f"{self.out_dir}/{name}"):
                fs.rename(self.spark, f"{self.out_dir}/{name}", f"{self.out_dir}/replaced-{self.run}/{name}")
            fs.rename(self.spark, self.folder(name), f"{self.out_dir}/{name}")
        fs.delete_own(self.spark, self.aside)


def replace_staging(spark: SparkSession, tables, out_dir: str) -> None:
    """Write the staging tables in place of the thirteen folders of an earlier run."""
    out = Replacement(spark, out_dir)
    write_staging(tables, out.aside)
    out.swap_in(list(STAGING_ORDER))
