"""Shared building blocks of the named jobs: inputs to cleaned sets to graphs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators.cleaning import current_documents, kept_tracks
from tunegraph.operators.graph import LazyTables
from tunegraph.operators.loading import PER_DOCUMENT, BulkLoad, bulk_load
from tunegraph.operators.staging import staging_tables
from tunegraph.session import cut_lineage
from tunegraph.sources import RawInputs, read_inputs

#: Artist whose loaded name is the default parameter of the per-artist queries.
DEFAULT_ARTIST_ID = "ARVQ7HOT00C0LLECTV"
#: Default album title of the one-album query.
DEFAULT_ALBUM = "Greatest Hits"
#: Default title of the case-insensitive title search.
DEFAULT_TITLE_SEARCH = "blue winter lights"
#: Default exact title of the similar-songs query.
DEFAULT_SIMILAR_TITLE = "Don't Stop The Rain"
#: Files written before this instant form the earlier of two deliveries.
DELIVERY_CUTOFF = datetime(2011, 7, 1, tzinfo=timezone.utc)


def inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    return read_inputs(spark, data_dir)


def early_delivery(raw: RawInputs) -> RawInputs:
    """The files written before the delivery cut-off; the mismatch log stays whole."""
    return raw.where_mtime(F.col("file_mtime") < F.lit(DELIVERY_CUTOFF))


def late_delivery(raw: RawInputs) -> RawInputs:
    """Only the files written since the delivery cut-off; the mismatch log stays whole."""
    return raw.where_mtime(F.col("file_mtime") >= F.lit(DELIVERY_CUTOFF))


def kept(raw: RawInputs) -> DataFrame:
    return kept_tracks(raw.track_records, raw.mismatch_log)


def documents(raw: RawInputs) -> DataFrame:
    return current_documents(raw.annotations)


def materialized(raw: RawInputs, kind: str, build) -> DataFrame:
    """``build()``, written to the shared folder when the job first needs it."""
    if kind not in raw.written:
        raw.written[kind] = cut_lineage(build())
    return raw.written[kind]


def staging(raw: RawInputs, song_key: str = "track_id", materialize: bool = False):
    """The thirteen staging tables of one delivery, built on first access.

    With ``materialize`` (for jobs that read many tables), kept tracks and
    current documents are written once to the shared folder on first use, so
    version selection, quarantine rules and pair parsing run once instead of
    once per table, and a lost executor resumes from the files.  Without it, a
    job reading one table keeps full column pruning down to the Parquet scan.
    """
    if materialize:
        return staging_tables(
            lambda: materialized(raw, "kept", lambda: kept(raw).drop("path", "file_mtime")),
            lambda: materialized(raw, "documents", lambda: documents(raw).select("track_id", "similars", "tags")),
            song_key,
        )
    return staging_tables(lambda: kept(raw), lambda: documents(raw), song_key)


def written_once(staged: LazyTables) -> LazyTables:
    """Staging tables for several readers: distinct rows are found and written once.

    Tables that only list what documents hold stay as they are, as they take no shuffle.
    """
    return LazyTables({
        name: lambda name=name: staged[name] if name in PER_DOCUMENT else cut_lineage(staged[name]) for name in staged
    })


def bulk(raw: RawInputs, whole: bool = True, edges_once: bool = False) -> BulkLoad:
    """The bulk-profile load of one delivery.

    Jobs that read most tables (``whole``) write the cleaned inputs once.  For
    those that read a few, each table cleans just the columns that it needs.

    Each marked table (staged rows with their load status) is written once
    to the shared folder when first needed; the graph, its rejects and its counts are filters and
    aggregates over those tables.  Edge tables aren't written for jobs that
    read each of them once (``edges_once``).
    """
    return bulk_load(
        staging(raw, materialize=whole),
        keep=lambda name, df: df if edges_once and name.startswith("rel_") else materialized(raw, f"bulk:{name}", lambda: df),
    )
