"""Bulk loading of staging tables into a property graph, with rejects.

The bulk profile builds a new graph: empty strings become NULL, node rows
with a NULL key are rejected (``blank_key``), one row per key wins
deterministically (the smallest tuple of its other columns, NULL lowest) and
the others are rejected (``duplicate_key``), and an edge loads only when both
ends are loaded keys of their labels (else ``missing_source``,
``missing_target`` or ``missing_both``).  Repeated edge rows load as
parallel edges.

Every table is marked once (a status column, NULL when the row loads); the
graph, the rejects and the counts are projections of the marked tables, so
Spark reuses one exchange per table for all three.  Edge validation is two
left joins, against the loaded key sets or the missing keys; a hot key (a popular tag, a pooled
album) on the edge side is split by AQE's skew-join handling, and small key
sets (years) become broadcasts at run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.frames import union_all
from tunegraph.functions import empty_to_null
from tunegraph.operators.graph import LazyTables, PropertyGraph, key_as_text
from tunegraph.schema import EDGE_TABLES, NODE_TABLES, NODES_BY_LABEL, EdgeTable, NodeTable
from tunegraph.session import DEFAULT_BROADCAST_ROWS, cut_lineage

#: Default limit of rejected rows above which a bulk load fails.
DEFAULT_TOLERANCE = 9_000_000
#: Edge tables with a row for every item that a document lists.
PER_DOCUMENT = ("rel_similar_songs", "rel_song_has_tag")


class TooManyRejects(RuntimeError):
    """Raised when a load rejects more rows than its tolerance."""


def nulls_for_empty_strings(df: DataFrame) -> DataFrame:
    """Replace ``''`` by NULL in every string column."""
    return df.select(
        *[
            empty_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def winner_order(columns: list[str]) -> list:
    """Ascending, NULL-lowest order over ``columns``: text by code point, numbers by value."""
    return [F.col(c).asc_nulls_first() for c in columns]


def mark_nodes(staged: DataFrame, table: NodeTable) -> DataFrame:
    """Staged node rows (empty strings as NULL) with a ``status`` column.

    ``status`` is NULL for the row that loads, else ``blank_key`` or
    ``duplicate_key``.
    """
    df = nulls_for_empty_strings(staged.select(*table.staging_columns))
    others = [c for c in table.staging_columns if c != table.key] or [table.key]
    # Rows without a key are rejected whatever their rank; a hash keeps them from meeting in one task.
    spread = F.when(F.col(table.key).isNull(), F.xxhash64(*others))
    rank = F.row_number().over(Window.partitionBy(table.key, spread).orderBy(*winner_order(others)))
    return df.withColumn(
        "status",
        F.when(F.col(table.key).isNull(), F.lit("blank_key")).when(rank > 1, F.lit("duplicate_key")),
    )


def loaded_nodes(marked: DataFrame, table: NodeTable) -> DataFrame:
    """The loaded rows of a marked node table, under their graph column names."""
    return marked.where(F.col("status").isNull()).select(
        *[F.col(s).alias(g) for s, g in zip(table.staging_columns, table.graph_columns)]
    )


def _with_source_found(edges: DataFrame, table: EdgeTable, keys: DataFrame) -> DataFrame:
    """``_hs`` is true where ``src`` is among ``keys``, else NULL.

    Edges of documents are many for each source, and nearly all sources are
    loaded.  Those are looked up once per source, and only the missing ones
    go to the edges, as long as they are few enough for a broadcast.
    """
    if table.name in PER_DOCUMENT:
        missing = cut_lineage(edges.select("src").where("src IS NOT NULL").distinct().join(keys, "src", "left_anti"))
        if missing.count() <= DEFAULT_BROADCAST_ROWS:
            marked = edges.join(F.broadcast(missing.withColumn("_missing", F.lit(True))), "src", "left")
            return marked.withColumn("_hs", F.when(F.col("src").isNotNull() & F.col("_missing").isNull(), True)).drop("_missing")
    return edges.join(keys.withColumn("_hs", F.lit(True)), "src", "left")


def mark_edges(staged: DataFrame, table: EdgeTable, src_keys: DataFrame, dst_keys: DataFrame) -> DataFrame:
    """Staged edge rows with ``status``: NULL when both ends are loaded keys."""
    df = nulls_for_empty_strings(staged.select(*table.columns))
    df = _with_source_found(df, table, src_keys.select(F.col(src_keys.columns[0]).alias("src")))
    df = df.join(dst_keys.select(F.col(dst_keys.columns[0]).alias("dst"), F.lit(True).alias("_hd")), "dst", "left")
    hs, hd = F.col("_hs").isNotNull(), F.col("_hd").isNotNull()
    status = (
        F.when(~hs & ~hd, F.lit("missing_both"))
        .when(~hs, F.lit("missing_source"))
        .when(~hd, F.lit("missing_target"))
    )
    return df.select(*table.columns, status.alias("status"))


def rejected_rows(name: str, marked: DataFrame) -> DataFrame:
    """The rejected ones of a table's marked rows, in the columns that all tables share."""
    if name.startswith("nodes_"):
        key = next(n.key for n in NODE_TABLES if n.name == name)
        src, dst = key_as_text(F.col(key)), F.lit(None).cast("string")
    else:
        src, dst = key_as_text(F.col("src")), key_as_text(F.col("dst"))
    return marked.where(F.col("status").isNotNull()).select(
        F.lit(name).alias("table_name"),
        F.col("status").alias("reason"),
        src.alias("src"),
        dst.alias("dst"),
        F.to_json(F.struct(*[c for c in marked.columns if c != "status"])).alias("record"),
    )


@dataclass
class BulkLoad:
    """A bulk-loaded graph together with every staged row's fate."""

    graph: PropertyGraph
    marked: Mapping[str, DataFrame]  # staging name -> staged rows with status

    def counts(self) -> DataFrame:
        """One row per table: loaded and rejected counts (they add up to staged)."""
        parts = [
            m.agg(
                F.count_if(F.col("status").isNull()).alias("loaded"),
                F.count_if(F.col("status").isNotNull()).alias("rejected"),
            ).select(F.lit(name).alias("table_name"), "loaded", "rejected")
            for name, m in self.marked.items()
        ]
        return union_all(parts)

    def rejects(self) -> DataFrame:
        """Every rejected row: table, reason, the row as JSON text, and its key(s) as text."""
        return union_all([rejected_rows(name, m) for name, m in self.marked.items()])

    def report(self) -> DataFrame:
        """Reject counts by (table_name, reason)."""
        return self.rejects().groupBy("table_name", "reason").agg(F.count("*").alias("rejected"))

    def dangling_edges(self) -> DataFrame:
        """Rejected edge rows with the missing side named; repeats stay repeats."""
        parts = [
            self.marked[t.name]
            .where(F.col("status").startswith("missing_"))
            .select(
                F.lit(t.name).alias("table_name"),
                key_as_text(F.col("src")).alias("src"),
                key_as_text(F.col("dst")).alias("dst"),
                F.regexp_replace("status", "^missing_", "").alias("missing"),
            )
            for t in EDGE_TABLES
        ]
        return union_all(parts)



def bulk_load(staging, keep=None) -> BulkLoad:
    """Load the thirteen staging tables under the bulk profile.

    Tables are built lazily: a query that reads one edge table marks only
    that table and the two node tables its ends need.  ``keep(name, df)``,
    when given, is applied to each marked table once (for example to write
    it to the shared folder so later jobs read it instead of loading again).
    """
    keep = keep or (lambda name, df: df)
    factories = {}
    nodes = {}
    edges = {}
    for t in NODE_TABLES:
        factories[t.name] = lambda t=t: keep(t.name, mark_nodes(staging[t.name], t))
        nodes[t.label] = lambda t=t: loaded_nodes(marked[t.name], t)
    for t in EDGE_TABLES:
        factories[t.name] = lambda t=t: keep(t.name, mark_edges(
            staging[t.name], t,
            graph.nodes[t.src_label].select(NODES_BY_LABEL[t.src_label].graph_key),
            graph.nodes[t.dst_label].select(NODES_BY_LABEL[t.dst_label].graph_key),
        ))
        edges[t.name] = lambda t=t: marked[t.name].where(F.col("status").isNull()).drop("status")
    marked = LazyTables(factories)
    graph = PropertyGraph(LazyTables(nodes), LazyTables(edges))
    return BulkLoad(graph, marked)


def check_tolerance(rejected_total: int, tolerance: int = DEFAULT_TOLERANCE) -> None:
    if rejected_total > tolerance:
        raise TooManyRejects(f"{rejected_total} rejected rows exceed the tolerance of {tolerance}")


def fail_above_tolerance(report: DataFrame, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """``report`` (with a ``rejected`` column), failing when its total exceeds ``tolerance``.

    The check is part of the plan (a scalar subquery and ``raise_error``), so
    the report is produced by the same action that checks it.
    """
    total = report.agg(F.coalesce(F.sum("rejected"), F.lit(0))).scalar()
    message = F.concat(
        F.lit("rejected rows exceed the tolerance of "), F.lit(str(tolerance)), F.lit(": "), total.cast("string")
    )
    return report.where(F.when(total > F.lit(tolerance), F.raise_error(message)).otherwise(F.lit(True)))


def dedupe_nodes(df: DataFrame, key: str, order_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep one whole row per key (the smallest by ``order_by``), return (kept, rejected).

    ``order_by`` defaults to all other columns in order, NULL lowest.  Rows
    with a NULL key are dropped from both.
    """
    others = order_by or [c for c in df.columns if c != key] or [key]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*winner_order(others)))
    ranked = df.where(F.col(key).isNotNull()).withColumn("_rank", rank)
    return (
        ranked.where("_rank = 1").drop("_rank"),
        ranked.where("_rank > 1").drop("_rank"),
    )


def unique_violations(staging: dict[str, DataFrame]) -> DataFrame:
    """Non-null node keys that occur on more than one staged row, per label."""
    parts = []
    for table in NODE_TABLES:
        key = empty_to_null(table.key) if isinstance(table.key_type, T.StringType) else F.col(table.key)
        parts.append(
            staging[table.name]
            .select(key_as_text(key).alias("node_key"))
            .where(F.col("node_key").isNotNull())
            .groupBy("node_key")
            .agg(F.count("*").alias("copies"))
            .where("copies > 1")
            .select(F.lit(table.label).alias("label"), "node_key", "copies")
        )
    return union_all(parts)


def id_conflicts(df: DataFrame, key: str, attr: str) -> DataFrame:
    """Keys carrying more than one distinct non-null ``attr``, with the sorted variants.

    Values are de-duplicated before grouping (a partial aggregate), so a hot
    key contributes one row per variant, not one per record.
    """
    return (
        df.where(F.col(attr).isNotNull())
        .select(key, attr)
        .distinct()
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(attr)).alias("names"))
        .where(F.size("names") > 1)
        .select(key, "names", F.size("names").alias("name_count"))
    )


__all__ = [
    "BulkLoad",
    "DEFAULT_TOLERANCE",
    "TooManyRejects",
    "bulk_load",
    "check_tolerance",
    "dedupe_nodes",
    "id_conflicts",
    "mark_edges",
    "mark_nodes",
    "nulls_for_empty_strings",
    "unique_violations",
]
