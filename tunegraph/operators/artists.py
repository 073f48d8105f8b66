"""Artists as a network: who is credited with whom, and how tightly neighbours are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.functions import fold_case
from tunegraph.session import cut_lineage

#: What stands between the names of a shared credit.
CREDIT_SEPARATOR = r";|_ | feat\. "


def link_credited_artists(tracks: DataFrame) -> DataFrame:
    """Every name in a track's credit, with the ids of the artists known by it.

    Names are learned from credits that hold a single one, whatever their case.
    """
    names = F.filter(
        F.transform(F.split("artist_name", CREDIT_SEPARATOR), lambda part: F.trim(part)), lambda part: part != ""
    )
    credits = tracks.select("track_id", "artist_id", names.alias("names"))
    known = (
        credits.where((F.size("names") == 1) & F.col("artist_id").isNotNull())
        .groupBy(fold_case(F.col("names")[0]).alias("name"))
        .agg(F.sort_array(F.collect_set("artist_id")).alias("artist_ids"))
    )
    parts = credits.select("track_id", F.explode("names").alias("credited_name")).distinct()
    return (
        parts.withColumn("name", fold_case("credited_name")).join(known, "name", "left")
        .select("track_id", "credited_name", F.coalesce("artist_ids", F.array().cast("array<string>")).alias("artist_ids"))
    )


def triangles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``neighbours``, ``triangles`` and ``clustering`` of each node ``id``; ``edges`` (src, dst) count in both directions.

    Each link points from the end with fewer neighbours to the one with more.
    A hub then has few links of its own, and the pairs of links that leave a
    node stay below the number of links times its square root.
    """
    ends = F.array_sort(F.array("src", "dst"))
    links = cut_lineage(edges.where("src != dst").select(ends[0].alias("a"), ends[1].alias("b")).distinct())
    degrees = cut_lineage(
        links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours"))
    )
    for end in ("a", "b"):
        links = links.join(degrees.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"{end}_rank")), end)
    directed = cut_lineage(
        links.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high"))
        .select(F.col("low.id").alias("low"), F.col("high.id").alias("high"), F.col("high").alias("rank"))
    )
    first = directed.select("low", F.col("high").alias("x"), F.col("rank").alias("x_rank"))
    second = directed.select("low", F.col("high").alias("y"), F.col("rank").alias("y_rank"))
    open_pairs = first.join(second, "low").where("x_rank < y_rank").select("low", "x", "y")
    closed = open_pairs.join(directed.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    counts = closed.select(F.explode(F.array("low", "x", "y")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (
        nodes.select("id").join(degrees, "id", "left").join(counts, "id", "left")
        .select("id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles"))
        .withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs))
    )
