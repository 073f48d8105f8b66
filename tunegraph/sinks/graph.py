"""Persisting a loaded graph: one Parquet table per label and edge table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tunegraph.operators.graph import PropertyGraph
from tunegraph.schema import EDGE_TABLES, NODE_TABLES, NODES_BY_NAME
from tunegraph.sinks import fs

#: Written last: names the folder of the tables and how the graph is keyed.
DESCRIPTION = "graph.json"
#: Folder of the rows that load, where rows are written apart by status.
LOADED = "status=__HIVE_DEFAULT_PARTITION__"


class TargetExists(FileExistsError):
    """Raised when a graph would be written over an existing one."""


def refuse_existing(spark: SparkSession, graph_dir: str) -> None:
    if fs.exists(spark, f"{graph_dir}/{DESCRIPTION}"):
        raise TargetExists(graph_dir)


def new_tables(spark: SparkSession, graph_dir: str) -> str:
    """A new subfolder for the tables of a graph; refuses a folder that holds one."""
    refuse_existing(spark, graph_dir)
    return f"{graph_dir}/tables-{uuid.uuid4().hex[:12]}"


def complete_graph(spark: SparkSession, tables: str, keys: Mapping[str, str], lower_case: bool) -> None:
    """Describe the graph in whose folder ``tables`` is, by which it counts as complete."""
    graph_dir, _, name = tables.rpartition("/")
    text = json.dumps({"tables": name, "keys": dict(keys), "lower_case": lower_case})
    fs.write_small_text(spark, f"{tables}/{DESCRIPTION}", text)
    fs.rename(spark, f"{tables}/{DESCRIPTION}", f"{graph_dir}/{DESCRIPTION}")


def write_marked(df: DataFrame, name: str, tables: str) -> DataFrame:
    """Write staged rows apart by their load ``status``, the last column; returns them as written.

    ``place_marked`` turns what was written into the tables of the graph and its
    rejects, so no row is written twice.
    """
    node = NODES_BY_NAME.get(name)
    stored = df.toDF(*node.graph_columns, "status") if node else df
    path = f"{tables}/marked/{name}"
    stored.sortWithinPartitions("status", node.graph_key if node else "src").write.option(
        "compression", "zstd").partitionBy("status").parquet(path)
    return df.sparkSession.read.schema(stored.schema).parquet(path).toDF(*df.columns)


def place_marked(spark: SparkSession, tables: str) -> None:
    """Move the marked rows to where they belong: a table each, and ``rejects`` by table and reason."""
    for t in (*NODE_TABLES, *EDGE_TABLES):
        marked = f"{tables}/marked/{t.name}"
        found = fs.list_folders(spark, marked)
        for folder in found:
            reason = folder.removeprefix("status=")
            target = t.name if folder == LOADED else f"rejects/table_name={t.name}/reason={reason}"
            fs.rename(spark, f"{marked}/{folder}", f"{tables}/{target}")
        if LOADED not in found:
            schema = t.graph_schema() if t in NODE_TABLES else t.schema()
            spark.createDataFrame([], schema).write.parquet(f"{tables}/{t.name}")
    fs.delete_own(spark, f"{tables}/marked")


def save_graph(g: PropertyGraph, graph_dir: str) -> None:
    """Write every table of ``g`` under ``graph_dir``.

    Refuses a folder that holds a graph.  The tables go to a new subfolder and
    count only once the description is there, so after a stop midway the same
    call can be made again.  Rows are sorted by key within each file so
    Parquet min/max statistics prune key lookups.
    """
    spark = g.node("ARTIST").sparkSession
    tables = new_tables(spark, graph_dir)
    for t in NODE_TABLES:
        g.node(t.label).sortWithinPartitions(g.keys[t.label]).write.option("compression", "zstd").parquet(f"{tables}/{t.name}")
    for t in EDGE_TABLES:
        g.edge(t.name).sortWithinPartitions("src").write.option("compression", "zstd").parquet(f"{tables}/{t.name}")
    complete_graph(spark, tables, g.keys, g.lower_case)
