"""Merge-profile jobs, profile comparison and delivery-to-delivery diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators import merging as mg
from tunegraph.operators.graph import PropertyGraph
from tunegraph.plans.common import bulk, early_delivery, inputs, late_delivery, materialized, staging
from tunegraph.session import new_work_path
from tunegraph.sinks.graph import save_graph
from tunegraph.sources import RawInputs
from tunegraph.sources.graph import load_graph


def merge_graph(raw: RawInputs) -> PropertyGraph:
    """One delivery loaded into an empty graph under the merge profile.

    Node tables are written once to the shared folder when first needed, as
    several edge tables look up their ends there.
    """
    return mg.merge_batch(
        staging(raw, song_key="song_id", materialize=True),
        keep=lambda name, df: materialized(raw, f"merge:{name}", lambda: df) if name.startswith("nodes_") else df,
    )


def merge_import_graph(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Save the merge-profile graph of all inputs to ``graph_dir`` and count its tables.

    Without ``graph_dir`` it goes to a new folder under the shared one.
    """
    target = graph_dir or new_work_path(spark, "merge")
    return mg.table_counts(run_merge(spark, inputs(spark, data_dir), None, target))


def run_merge(spark: SparkSession, raw: RawInputs, base_dir: str | None, out_dir: str) -> PropertyGraph:
    """Merge one delivery into the snapshot at ``base_dir`` (or an empty graph) as ``out_dir``.

    Every merge writes a new snapshot folder and never the one it reads, so a
    stop mid-write leaves the base intact and a rerun starts from it again.
    """
    base = load_graph(spark, base_dir) if base_dir else None
    save_graph(mg.merge_into(base, merge_graph(raw)), out_dir)
    return load_graph(spark, out_dir)


def add_delivery(spark: SparkSession, raw: RawInputs, base_dir: str, out_dir: str) -> PropertyGraph:
    """Add a delivery that holds only new files to the snapshot at ``base_dir``, as ``out_dir``."""
    merged = mg.add_new_files(
        load_graph(spark, base_dir),
        staging(raw, song_key="song_id", materialize=True),
        keep=lambda name, df: materialized(raw, f"merged:{base_dir}:{name}", lambda: df),
    )
    save_graph(merged, out_dir)
    return load_graph(spark, out_dir)


def merge_new_files_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table before and after the later files are added to the graph of the earlier ones.

    The later delivery doesn't repeat the earlier files, so its edges may end
    at nodes that only the stored graph has.
    """
    raw = inputs(spark, data_dir)
    first, second = new_work_path(spark, "merge-a"), new_work_path(spark, "merge-b")
    before = mg.table_counts(run_merge(spark, early_delivery(raw), None, first))
    after = mg.table_counts(add_delivery(spark, late_delivery(raw), first, second))
    return before.withColumnRenamed("row_count", "rows_before").join(
        after.withColumnRenamed("row_count", "rows_after"), "table_name")


def merge_graph_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early delivery merged into an empty graph, then all files merged on top.

    Both snapshots are written to new folders under the shared folder; the
    result is the per-table count of the final snapshot.
    """
    raw = inputs(spark, data_dir)
    first = new_work_path(spark, "merge-a")
    second = new_work_path(spark, "merge-b")
    run_merge(spark, early_delivery(raw), None, first)
    return mg.table_counts(run_merge(spark, raw, first, second))


def merge_profile_artist_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARTIST nodes as the merge profile stores them."""
    return mg.merge_artist_nodes(staging(inputs(spark, data_dir))["nodes_artists"])


def merge_profile_song_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SONG nodes as the merge profile stores them: one per song id."""
    return mg.merge_song_nodes(staging(inputs(spark, data_dir))["nodes_songs"])


def merge_profile_song_tag_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """SONG HAS_TAG edges as the merge profile stores them."""
    return merge_graph(inputs(spark, data_dir)).edge("rel_song_has_tag")


def merge_profile_similar_song_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """SONG SIMILAR_TO edges as the merge profile stores them."""
    return merge_graph(inputs(spark, data_dir)).edge("rel_similar_songs")


def profile_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: bulk loaded count, merge count and their difference."""
    raw = inputs(spark, data_dir)
    b = bulk(raw, edges_once=True).counts().select("table_name", F.col("loaded").alias("bulk_count"))
    m = mg.table_counts(merge_graph(raw)).select("table_name", F.col("row_count").alias("merge_count"))
    return b.join(m, "table_name").select(
        "table_name", "bulk_count", "merge_count",
        (F.col("bulk_count") - F.col("merge_count")).alias("difference"),
    )


def graph_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items added and removed per table between the early and the full bulk graph."""
    raw = inputs(spark, data_dir)
    return mg.snapshot_diff(bulk(early_delivery(raw), edges_once=True).graph, bulk(raw, edges_once=True).graph)
