"""Extraction jobs: raw inputs to cleaned sets and the thirteen staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.frames import union_all
from tunegraph.operators import cleaning, staging as stg
from tunegraph.plans.common import documents, inputs, kept, staging
from tunegraph.schema import STAGING_ORDER


def parse_mismatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song/track id pairs of the well-formed lines of the mismatch log."""
    return cleaning.parse_mismatch_lines(inputs(spark, data_dir).mismatch_log)


def quarantine_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current track files that cannot become graph rows, with the reason."""
    return cleaning.quarantine_tracks(inputs(spark, data_dir).track_records)


def exclude_mismatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept track set every graph job starts from."""
    return kept(inputs(spark, data_dir)).select("path", "track_id", "song_id", "artist_id", "file_mtime")


def quarantine_annotation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current annotation documents whose pairs cannot be read, with the first reason."""
    return cleaning.quarantine_documents(inputs(spark, data_dir).annotations)


def read_annotation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current annotation documents with typed pairs and a parsed crawl time."""
    return documents(inputs(spark, data_dir))


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusion pairs, kept tracks, and kept tracks with a non-zero year, as one row."""
    raw = inputs(spark, data_dir)
    pairs = cleaning.parse_mismatch_lines(raw.mismatch_log).agg(F.count("*").alias("mismatch_pairs"))
    tracks = kept(raw).agg(
        F.count("*").alias("tracks"), F.count_if(F.col("year") != 0).alias("tracks_with_year")
    )
    return pairs.select(
        "mismatch_pairs",
        tracks.select("tracks").scalar().alias("tracks"),
        tracks.select("tracks_with_year").scalar().alias("tracks_with_year"),
    )


def tag_vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tags from artist terms, from song tags, and from both."""
    raw = inputs(spark, data_dir)
    return stg.tag_vocabulary_counts(kept(raw), documents(raw))


def _staging_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return staging(inputs(spark, data_dir))[name]


def artist_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging ARTIST rows: distinct artist descriptions of kept tracks."""
    return _staging_table(spark, data_dir, "nodes_artists")


def song_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging SONG rows, one per kept track."""
    return _staging_table(spark, data_dir, "nodes_songs")


def album_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging ALBUM rows: distinct exact album titles."""
    return _staging_table(spark, data_dir, "nodes_albums")


def year_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging YEAR rows: distinct years above zero."""
    return _staging_table(spark, data_dir, "nodes_years")


def tag_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging TAG rows: artist terms and document tags as one vocabulary."""
    return _staging_table(spark, data_dir, "nodes_tags")


def similar_artist_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging_table(spark, data_dir, "rel_similar_artists")


def performs_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging_table(spark, data_dir, "rel_performs")


def has_album_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging_table(spark, data_dir, "rel_artist_has_album")


def artist_tag_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging_table(spark, data_dir, "rel_artist_has_tag")


def in_album_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging_table(spark, data_dir, "rel_song_in_album")


def similar_song_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging_table(spark, data_dir, "rel_similar_songs")


def song_tag_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging_table(spark, data_dir, "rel_song_has_tag")


def released_on_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging_table(spark, data_dir, "rel_song_year")


def staging_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per staging table, repeats counted."""
    parts = [
        tables[name].agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in STAGING_ORDER
    ]
    return union_all(parts)


def extract_graph_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen staging tables' row counts (the tables themselves: ``staging``)."""
    return staging_counts(staging(inputs(spark, data_dir), materialize=True))
