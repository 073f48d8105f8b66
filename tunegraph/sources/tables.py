"""Readers for the three raw inputs of the extraction.

Each reader takes the folder that holds the Parquet files and applies an
explicit schema (no inference), so a drifted file fails loudly instead of
silently changing types.  Column pruning and filter pushdown reach the scan
because every later step is declarative.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tunegraph.schema import ANNOTATIONS_SCHEMA, MISMATCH_LOG_SCHEMA, TRACK_RECORDS_SCHEMA


def read_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded track files: one row per file read."""
    return spark.read.schema(TRACK_RECORDS_SCHEMA).parquet(f"{data_dir}/track_records.parquet")


def read_annotation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation documents as read: pairs are still arrays of text."""
    return spark.read.schema(ANNOTATIONS_SCHEMA).parquet(f"{data_dir}/annotations.parquet")


def read_mismatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mismatch error log, one row per text line."""
    return spark.read.schema(MISMATCH_LOG_SCHEMA).parquet(f"{data_dir}/mismatch_log.parquet")


@dataclass(frozen=True)
class RawInputs:
    """The three inputs of one delivery.

    ``written`` holds the tables that the job has derived from them and written
    so far.  It lives as long as the job: the next one reads its inputs anew.
    """

    track_records: DataFrame
    annotations: DataFrame
    mismatch_log: DataFrame
    written: dict[str, DataFrame] = field(default_factory=dict, compare=False)

    def where_mtime(self, condition) -> "RawInputs":
        """Restrict both file corpora by a condition on ``file_mtime``; the log stays whole."""
        return RawInputs(
            self.track_records.where(condition),
            self.annotations.where(condition),
            self.mismatch_log,
        )


def read_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    return RawInputs(
        read_track_records(spark, data_dir),
        read_annotation_rows(spark, data_dir),
        read_mismatch_log(spark, data_dir),
    )
