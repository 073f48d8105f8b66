"""Interleave sources so that every stretch of the corpus holds the target mix.

Each source is cut into blocks.  The sources are the leaves of a binary tree
that keeps large ones near its root (Huffman, 1952).  A node deals its slots to
its two children in the ratio of their weights, so that after any number of
slots each child is within half a block of its part.  What a leaf is off its
weight is then under two blocks at every slot, however long the corpus is.  The
slot of a block follows from its number and the path to the root alone.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.tables import numbered, packed, read_table, unpacked, with_running_totals

#: Of more sources than this, the smallest are mixed as one: weights are gathered in one place.
MAX_SOURCES = 10_000
#: Weights are rounded to this part of their sum; block numbers times it must fit a long.
PARTS = 1 << 31


def paths_to_root(weights: dict[str | None, float]) -> dict[str | None, list[tuple[int, int, int]]]:
    """Per source, for each node on its way up: its weight, that of its parent, and 1 if it takes the earlier slot of a tie."""
    total = sum(weights.values())
    heap = [(max(1, round(w / total * PARTS)), i, [s]) for i, (s, w) in enumerate(weights.items())]
    heapq.heapify(heap)
    paths: dict[str | None, list[tuple[int, int, int]]] = {s: [] for s in weights}
    for node in range(len(heap), 2 * len(heap) - 1):
        (small, _, few), (large, _, others) = heapq.heappop(heap), heapq.heappop(heap)
        for weight, sources, first in ((small, few, 0), (large, others, 1)):
            for s in sources:
                paths[s].append((weight, small + large, first))
        heapq.heappush(heap, (small + large, node, few + others))
    return paths


def tempered_weights(docs: DataFrame, source: str, exponent: float) -> dict[str | None, float]:
    """Weights that grow as the row count to the power ``exponent``; below 1 they lift small sources.

    ``None`` has the weights of null and of the smallest of too many sources together.
    """
    counts = docs.groupBy(F.col(source).alias("name")).count()
    largest = counts.where("name IS NOT NULL").orderBy(F.desc("count"), "name").limit(MAX_SOURCES).collect()
    weights: dict[str | None, float] = {r["name"]: r["count"] ** exponent for r in largest}
    others = F.col("name").isNull()
    if len(largest) == MAX_SOURCES:
        name, count = largest[-1]
        others |= (F.col("count") < count) | ((F.col("count") == count) & (F.col("name") > name))
    rest = counts.where(others).agg(F.sum(F.pow("count", F.lit(exponent)))).first()[0]
    return weights | ({None: rest} if rest else {})


def mix_sources(
    rows: DataFrame, weights: dict[str | None, float], *, source: str, order: list[str], block_rows: int = 16
) -> DataFrame:
    """Add ``block``, ``slot`` (of the block) and ``position`` (of the row) in the mixed corpus.

    No row is dropped or repeated: when a source runs out, the others go on in
    proportion.  Rows whose source is null or has no weight are mixed as one
    source with the weight of ``None``; without that weight they are an error.
    Rows of a source keep ``order``; ties may fall either way.  An empty table
    gives no rows.  ``rows`` may have columns of any name; ones called like the
    three new columns are replaced.
    """
    spark = rows.sparkSession
    paths = list(enumerate(paths_to_root(weights).items()))
    names = spark.createDataFrame([(s, i) for i, (s, _) in paths if s is not None], "source string, mix_id int")
    unnamed = next((F.lit(i) for i, (s, _) in paths if s is None), F.raise_error(
        F.concat(F.lit("no weight for source "), F.coalesce("source", F.lit("null")))).cast("int"))
    held, keys = packed(rows, order, source=F.col(source))
    named = held.join(F.broadcast(names), "source", "left").select("row", *keys, F.coalesce("mix_id", unnamed).alias("mix_id"))
    indexed = with_running_totals(named, ["mix_id", *keys], {})
    firsts = indexed.groupBy("mix_id").agg(F.min("row_index").alias("first_index"))
    ways = spark.createDataFrame(
        [(i, path) for i, (_, path) in paths], "mix_id int, path array<struct<weight: long, whole: long, first: long>>"
    )
    slots = (
        indexed.join(F.broadcast(firsts), "mix_id").join(F.broadcast(ways), "mix_id")  # a row per source
        .withColumn("in_source", F.col("row_index") - F.col("first_index"))
        .withColumn("block", F.floor(F.col("in_source") / block_rows))
        .withColumn("slot", F.expr(
            "aggregate(path, block, (n, up) -> ((2 * n + 1) * up.whole - up.first) div (2 * up.weight))"
        ))
        .select("row", "block", "in_source", "slot")
    )
    return unpacked(
        with_running_totals(slots, ["slot", "in_source"], {}),
        block=F.col("block"), slot=F.col("slot"), position=F.col("row_index"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its position in a mix that lifts small sources (exponent 0.5)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("source"))
    return mix_sources(docs, tempered_weights(docs, "source", 0.5), source="source", order=["doc_id"])


def in_mixed_order(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """The same rows and columns, stored in mixed order: file after file, row after row.

    A null source counts as a source of its own, together with the empty name.
    """
    rows = numbered(docs, source=F.coalesce("source", F.lit("")), doc_id=F.col("doc_id"))
    keys = rows.select("row_id", "source", "doc_id")
    mixed = mix_sources(keys, tempered_weights(keys, "source", exponent), source="source", order=["doc_id", "row_id"])
    return (
        rows.select("row_id", "row").join(mixed.select("row_id", "position"), "row_id")
        .repartitionByRange("position").sortWithinPartitions("position").select("row.*")
    )
