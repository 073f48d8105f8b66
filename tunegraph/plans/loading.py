"""Bulk-load jobs and data-quality reports over the staged graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators import loading
from tunegraph.operators.queries import graph_summary
from tunegraph.plans.common import bulk, inputs, staging, written_once
from tunegraph.session import cut_lineage, new_work_path
from tunegraph.sinks.graph import complete_graph, new_tables, place_marked, write_marked
from tunegraph.sinks.staging import write_staging
from tunegraph.sources.graph import load_graph


def run_bulk_import(
    spark: SparkSession, staged: Mapping[str, DataFrame], graph_dir: str, tolerance: int | None = loading.DEFAULT_TOLERANCE
) -> DataFrame:
    """Load staging tables into a new graph folder, their rejects with it; returns the counts per table.

    Refuses a folder that holds a graph; leaves none when the rejects exceed
    ``tolerance``, if there is one.
    """
    tables = new_tables(spark, graph_dir)
    load = loading.bulk_load(staged, keep=lambda name, df: write_marked(df, name, tables))
    counts = cut_lineage(load.counts())
    if tolerance is not None:
        loading.check_tolerance(counts.agg(F.sum("rejected")).first()[0] or 0, tolerance)
    place_marked(spark, tables)
    complete_graph(spark, tables, load.graph.keys, load.graph.lower_case)
    return counts


def bulk_graph_import(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None, tolerance: int = loading.DEFAULT_TOLERANCE
) -> DataFrame:
    """Build the bulk graph and save it to ``graph_dir``; loaded and rejected rows per table.

    Without ``graph_dir`` it goes to a new folder under the shared one.
    """
    target = graph_dir or new_work_path(spark, "graph")
    return run_bulk_import(spark, staging(inputs(spark, data_dir), materialize=True), target, tolerance)


def dedupe_artist_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ARTIST row per id: the smallest (mbid, 7digital id, name), NULL lowest."""
    staged = staging(inputs(spark, data_dir))["nodes_artists"]
    kept, _ = loading.dedupe_nodes(loading.nulls_for_empty_strings(staged), "artist_id")
    return kept.select(
        F.col("artist_id").alias("id"),
        F.col("artist_mbid").alias("idmb"),
        F.col("artist_7did").alias("id7d"),
        F.col("artist_name").alias("name"),
    )


def artist_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids with several distinct names, with the sorted variants."""
    staged = staging(inputs(spark, data_dir))["nodes_artists"]
    return loading.id_conflicts(staged, "artist_id", "artist_name").withColumn(
        "name_count", F.col("name_count").cast("int")
    )


def node_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node keys occurring on more than one staged row, per label."""
    return loading.unique_violations(staging(inputs(spark, data_dir)))


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged edges rejected by the bulk load for a missing end."""
    return bulk(inputs(spark, data_dir)).dangling_edges()


def import_report(
    spark: SparkSession, data_dir: str, tolerance: int = loading.DEFAULT_TOLERANCE
) -> DataFrame:
    """Reject counts by table and reason; fails when the total exceeds ``tolerance``."""
    report = bulk(inputs(spark, data_dir)).report()
    return loading.fail_above_tolerance(report, tolerance)


def build_graph_and_summarize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, tolerance: int = loading.DEFAULT_TOLERANCE
) -> DataFrame:
    """Raw inputs to staging tables and the bulk graph, both saved, summarised as node and edge counts.

    They go to ``staging`` and ``graph`` under ``out_dir``, by default a new
    folder under the shared one.
    """
    out_dir = out_dir or new_work_path(spark, "build")
    staged = written_once(staging(inputs(spark, data_dir), materialize=True))
    write_staging(staged, f"{out_dir}/staging")
    run_bulk_import(spark, staged, f"{out_dir}/graph", tolerance)
    return graph_summary(load_graph(spark, f"{out_dir}/graph"))
