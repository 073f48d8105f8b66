"""Contiguous shards of nearly equal size.

The documents keep one total order.  Every document knows how many bytes lie
before it, from prefix sums over per-partition totals, and the shards are cut
where that number passes equal targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.tables import packed, read_table, unpacked, with_running_totals


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of a text and its separator; a null text has only the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(docs: DataFrame, shards: int, order: list[str], size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the position in the shard.

    A document belongs to the shard in which its middle byte falls, so each cut
    is off its target by half a document at most, and a hot source or a large
    group of equal texts is cut like anything else.  ``size`` must be positive.
    Rows that tie in ``order`` come in any order, each with its own slot.
    An empty table gives no rows; shards stay empty when there are fewer
    documents than shards.  ``docs`` may have columns of any name; ones called
    ``shard`` or ``slot`` are replaced.
    """
    rows, keys = packed(docs, order, size=F.col(size).cast("long"))
    placed = with_running_totals(rows, keys, {"bytes_before": "size"})
    total = docs.agg(F.coalesce(F.sum(size), F.lit(1)).alias("total_bytes"))
    sharded = placed.crossJoin(F.broadcast(total)).withColumn(
        "shard", F.expr(f"int((2 * bytes_before + size) * {shards} div (2 * total_bytes))")
    )
    starts = sharded.groupBy("shard").agg(F.min("row_index").alias("first_index"))
    return unpacked(
        sharded.join(F.broadcast(starts), "shard"),  # one row per shard
        shard=F.col("shard"), slot=F.col("row_index") - F.col("first_index"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(docs, 8, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
