"""What the corpus operators share: numbered rows, running totals, table access."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegraph.session import cut_lineage


#: Texts that a worker prepares at a time; what is made of them can be several times their size.
TEXTS_AT_ONCE = 1_000


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows`` at most, without copying them."""
    for b in batches:
        for start in range(0, b.num_rows, rows):
            yield b.slice(start, rows)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def numbered(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` written once, each row packed in ``row`` beside a unique ``row_id``.

    Operators work on ``row_id`` and ``columns`` alone.  Repeated rows and null
    or repeated keys therefore stay apart, and no column of ``df`` can clash
    with one of the operator's own.
    """
    return cut_lineage(
        df.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.struct("*").alias("row"),
            *(c.alias(name) for name, c in columns.items()),
        )
    )


def packed(df: DataFrame, order: list[str], **columns: Column) -> tuple[DataFrame, list[str]]:
    """Each row packed in ``row`` beside ``columns`` and what it is sorted by; the names of the latter."""
    keys = [f"key_{i}" for i in range(len(order))]
    return df.select(
        F.struct("*").alias("row"),
        *(F.col(c).alias(k) for c, k in zip(order, keys, strict=True)),
        *(c.alias(name) for name, c in columns.items()),
    ), keys


def unpacked(rows: DataFrame, **columns: Column) -> DataFrame:
    """The columns packed in ``row`` and the new ``columns``, which replace those of the same name."""
    replaced = {name.lower() for name in columns}
    own = [c for c in rows.schema["row"].dataType.names if c.lower() not in replaced]
    return rows.select(*(F.col("row").getField(c).alias(c) for c in own), *(c.alias(name) for name, c in columns.items()))


def with_running_totals(df: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for every row, its index and running totals in the order of ``order``.

    ``totals`` maps a new column to the number column it sums over all earlier
    rows; ``row_index`` counts them.  The rows are range-partitioned and written
    with their partition number, so that one partition's totals shift the next
    one's without any task seeing more than a partition.  The only table that
    is gathered has one row per partition.
    """
    placed = cut_lineage(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sums = {"row_index": F.lit(1), **{name: F.col(c) for name, c in totals.items()}}
    parts = placed.groupBy("part").agg(*(F.sum(c).alias(f"{name}_of_part") for name, c in sums.items()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part", *(F.coalesce(F.sum(f"{name}_of_part").over(earlier), F.lit(0)).alias(f"{name}_before") for name in sums)
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The index inside the partition settles ties once, for all totals alike.
    counted = placed.select("*", *(F.sum(c).over(within).alias(f"{name}_to_here") for name, c in sums.items()))
    joined = counted.join(F.broadcast(offsets), "part")
    return joined.select(
        *df.columns,
        *((F.col(f"{name}_before") + F.col(f"{name}_to_here") - c).alias(name) for name, c in sums.items()),
    )


def with_unique_ids(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """``row_id`` and the packed ``row``; ``key`` serves as ``row_id`` if it is a number for every row and never repeats."""
    if df.schema[key].dataType.typeName() in ("integer", "long"):
        rows, keys = df.agg(F.count("*"), F.count_distinct(key)).first()
        if rows == keys:
            return df.select(F.col(key).cast("long").alias("row_id"), F.struct("*").alias("row"))
    return numbered(df)
