"""Jobs on artists as a network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators import artists
from tunegraph.plans.common import inputs, kept
from tunegraph.plans.graph_queries import open_graph


def link_collaborating_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist that a kept track's credit names, found by name."""
    return artists.link_credited_artists(kept(inputs(spark, data_dir)))


def artist_similarity_triangles(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """How tightly the artists around each artist are linked among themselves."""
    g = open_graph(spark, data_dir, graph_dir)
    found = artists.triangles(g.node("ARTIST"), g.edge("rel_similar_artists"))
    return found.withColumnRenamed("id", "artist_id")
