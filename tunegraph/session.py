"""Session-level helpers: shared work folders, lineage cuts, checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Row bound under which a join side is broadcast after a bounded count.
DEFAULT_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch space (lineage cuts, snapshots written only to be
    read back) use it, because every executor can see it.  It must be set by
    whoever starts the session; this library never picks a local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and continue from the files.

    The written table survives the loss of executors (unlike cached or
    locally checkpointed blocks), is computed once (an RDD checkpoint runs
    its input twice), and reads back with column pruning and filter
    pushdown.  Iterative jobs call this every round to keep plans short.
    """
    spark = df.sparkSession
    path = new_work_path(spark, "stage")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after proving ``df`` has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check costs at most
    that many rows of work.  Beyond the bound the side is returned unhinted
    and Spark plans a shuffle join (with AQE skew splitting) instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
