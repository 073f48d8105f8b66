"""CSV exports of the staging tables for graph-database loaders.

Two layouts:

* headed CSV: one folder per table of gzip files, a header line per file, columns named
  as a row-by-row loader expects (``single_file`` coalesces to one file per
  table, for loaders that need it; otherwise files are written in parallel);
* import bundle: headerless parts named ``<short name>-NNN`` in one folder,
  plus one ``hdr-<short name>.csv`` per table with the typed header that an
  offline bulk importer reads.

Fields are quoted where needed and quotes are doubled, so commas, quotes,
newlines and padding blanks in titles survive.  NULL is written as an empty
field; the loaders treat empty fields as absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunegraph.schema import EDGES_BY_NAME, NODES_BY_NAME, STAGING_ORDER
from tunegraph.session import new_work_path
from tunegraph.sinks import fs

#: Writer options that keep commas, quotes, newlines and blanks intact.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Matching reader options (multi-line records, doubled quotes).
CSV_READ_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def write_options(df: DataFrame) -> dict:
    """Writer options for ``df``: quote where needed, and every field of one-column tables.

    A NULL in a one-column table would otherwise become an empty line,
    which CSV readers skip; quoted, it reads back as an empty field.
    """
    return dict(CSV_WRITE_OPTIONS, quoteAll="true") if len(df.columns) == 1 else CSV_WRITE_OPTIONS


def plain_header(table_name: str) -> str:
    t = NODES_BY_NAME.get(table_name) or EDGES_BY_NAME[table_name]
    return t.plain_header


def typed_header(table_name: str) -> str:
    t = NODES_BY_NAME.get(table_name) or EDGES_BY_NAME[table_name]
    return t.typed_header


def short_name(table_name: str) -> str:
    t = NODES_BY_NAME.get(table_name) or EDGES_BY_NAME[table_name]
    return t.short_name


def write_headed_csv(tables: dict[str, DataFrame], out_dir: str, single_file: bool = False) -> None:
    """One folder of headed CSV per table, columns renamed to the plain header."""
    for name in STAGING_ORDER:
        df = tables[name]
        df = df.toDF(*plain_header(name).split(","))
        if single_file:
            df = df.coalesce(1)
        df.write.mode("errorifexists").options(**write_options(df)).option("header", "true").option("compression", "gzip").csv(
            f"{out_dir}/{name}"
        )


def write_import_bundle(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Headerless parts ``<short>-NNN`` plus ``hdr-<short>.csv`` files in ``out_dir``.

    Each table is written in parallel to a folder of its own next to the
    bundle, then its committed parts are renamed into the bundle; the
    staging folders are this job's own and are removed afterwards.
    """
    staging_root = new_work_path(spark, "bundle-parts")
    for name in STAGING_ORDER:
        short = short_name(name)
        folder = f"{staging_root}/{short}"
        tables[name].write.mode("errorifexists").options(**write_options(tables[name])).option(
            "header", "false").csv(folder)
        parts = [p for p in fs.list_names(spark, folder) if p.startswith("part-")]
        for i, part in enumerate(parts):
            fs.rename(spark, f"{folder}/{part}", f"{out_dir}/{short}-{i:03d}")
        fs.write_small_text(spark, f"{out_dir}/hdr-{short}.csv", typed_header(name) + "\n")
    fs.delete_own(spark, staging_root)
