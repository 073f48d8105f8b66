"""Reading a saved graph back by the graph schema."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tunegraph.frames import union_all
from tunegraph.operators.graph import PropertyGraph
from tunegraph.operators.loading import rejected_rows
from tunegraph.schema import EDGE_TABLES, NODE_TABLES
from tunegraph.sinks import fs
from tunegraph.sinks.graph import DESCRIPTION


class NoGraph(FileNotFoundError):
    """Raised for a folder that holds no graph, or one that wasn't written to the end."""


def _description(spark: SparkSession, graph_dir: str) -> dict:
    path = f"{graph_dir}/{DESCRIPTION}"
    if not fs.exists(spark, path):
        raise NoGraph(f"{graph_dir} holds no complete graph")
    return json.loads(fs.read_small_text(spark, path))


def load_graph(spark: SparkSession, graph_dir: str) -> PropertyGraph:
    """The graph written by ``save_graph``, every table read with its declared schema."""
    about = _description(spark, graph_dir)
    folder = f"{graph_dir}/{about['tables']}"
    return PropertyGraph(
        {t.label: spark.read.schema(t.graph_schema()).parquet(f"{folder}/{t.name}") for t in NODE_TABLES},
        {t.name: spark.read.schema(t.schema()).parquet(f"{folder}/{t.name}") for t in EDGE_TABLES},
        about["keys"], about["lower_case"],
    )


def load_rejects(spark: SparkSession, graph_dir: str) -> DataFrame:
    """Rows that the load of a saved graph rejected: table, reason, keys and the row as JSON."""
    folder = f"{graph_dir}/{_description(spark, graph_dir)['tables']}/rejects"
    parts = []
    for t in (*NODE_TABLES, *EDGE_TABLES):
        schema, columns = (t.graph_schema(), t.staging_columns) if t in NODE_TABLES else (t.schema(), t.columns)
        if fs.exists(spark, f"{folder}/table_name={t.name}"):
            rows = spark.read.schema(schema.add("reason", "string")).parquet(f"{folder}/table_name={t.name}")
        else:
            rows = spark.createDataFrame([], schema.add("reason", "string"))
        parts.append(rejected_rows(t.name, rows.toDF(*columns, "status")))
    return union_all(parts)
