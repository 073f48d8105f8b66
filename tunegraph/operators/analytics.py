"""Graph analytics over the loaded graph: ranks, components, hops, sketches, LSH.

Iterative algorithms run as DataFrame joins and aggregations, one round per
loop step; every few rounds the state is checkpointed to the shared folder
so the plan stays short and a lost executor recomputes at most a few rounds.
Convergence tests are single-row aggregates; no vertex or edge set is ever
collected to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.session import cut_lineage

DAMPING = 0.85
#: Links of a rank iteration that one task holds, about.
LINKS_PER_TASK = 250_000


# ---------------------------------------------------------------------------
# PageRank
# ---------------------------------------------------------------------------


def _rank_iterations(
    vertices: DataFrame,
    links: DataFrame,
    teleport: Column,
    dangling_to: Column,
    initial: Column,
    tol: float,
    max_iter: int,
) -> DataFrame:
    """Power iteration of rank = (1-d)*teleport + d*(inflow + dangling_to * dangling mass).

    ``vertices`` has columns ``id`` and ``n``; ``links`` distinct (src, dst)
    pairs between vertices.  ``teleport``, ``dangling_to`` and ``initial``
    are expressions over ``id`` and ``n``.  Each round is materialised by one
    single-row action that also yields the round's largest relative change
    and the rank mass held by vertices without links out (used by the next
    round).  Every round's state goes to the reliable checkpoint folder:
    the plan stays one round deep and a lost executor costs one round.
    Links are dealt over the tasks once and stay there; ranks go to them in
    shuffles, as a broadcast would pass them through the driver every round.
    """
    links = cut_lineage(links)
    outdeg = links.groupBy("src").agg(F.count("*").alias("outdeg"))
    weighted = cut_lineage(
        links.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"))
    )
    weighted = weighted.repartition(1 + weighted.count() // LINKS_PER_TASK, "src").persist()
    state = cut_lineage(
        vertices.join(outdeg.select(F.col("src").alias("id"), F.lit(False).alias("_has_out")), "id", "left")
        .select("id", F.col("_has_out").isNull().alias("dangling"), "n")
        .withColumn("rank", initial)
    )
    mass = state.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        inflow = (
            weighted.join(state.select(F.col("id").alias("src"), "rank").hint("shuffle_hash"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        new = state.join(inflow.hint("shuffle_hash"), state["id"] == inflow["dst"], "left").select(
            "id", "dangling", "n",
            ((1 - DAMPING) * teleport + DAMPING * (F.coalesce("inflow", F.lit(0.0)) + dangling_to * F.lit(mass))).alias(
                "rank"
            ),
            F.col("rank").alias("_prev"),
        )
        new = cut_lineage(new)
        change, mass = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_prev")) / F.greatest(F.col("rank"), F.lit(1e-300))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        state = new.drop("_prev")
        if change is None or change < tol:
            weighted.unpersist()
            return state.select("id", "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")


def pagerank(
    vertices: DataFrame, links: DataFrame, tol: float = 1e-8, max_iter: int = 500
) -> DataFrame:
    """Global PageRank (damping 0.85, dangling mass spread evenly); ranks sum to 1.

    Iterates until the largest relative change of a rank in one round is
    below ``tol``; the remaining error is then below about 6 * ``tol``.
    """
    v = cut_lineage(vertices.select("id").distinct())
    n = v.count()
    v = v.withColumn("n", F.lit(n).cast("double"))
    return _rank_iterations(
        v, links, teleport=F.lit(1.0) / F.col("n"), dangling_to=F.lit(1.0) / F.col("n"),
        initial=F.lit(1.0) / F.col("n"), tol=tol, max_iter=max_iter,
    )


def personalized_pagerank(
    vertices: DataFrame, links: DataFrame, seed: str, tol: float = 1e-8, max_iter: int = 500
) -> DataFrame:
    """PageRank whose teleport and dangling mass return to one seed vertex.

    Only vertices with a positive rank are returned (those reachable from
    the seed); nothing when the seed is not a vertex.
    """
    is_seed = (F.col("id") == F.lit(seed)).cast("double")
    v = cut_lineage(vertices.select("id").distinct()).withColumn("n", F.lit(1.0))
    ranks = _rank_iterations(
        v, links, teleport=is_seed, dangling_to=is_seed, initial=is_seed,
        tol=tol, max_iter=max_iter,
    )
    return ranks.where("rank > 0")


# ---------------------------------------------------------------------------
# Connected components: alternating large-star / small-star rounds
# (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014)
# ---------------------------------------------------------------------------


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        nb.where(F.col("v") > F.col("u")).join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    leaves = nb.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    centers = m.select("u", F.col("m").alias("v"))
    return leaves.unionByName(centers).distinct()


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def _star_edges(edges: DataFrame) -> DataFrame:
    """Undirected edges (u, v) turned into one star per component, around its smallest vertex ``v``."""
    e = cut_lineage(
        edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where("u != v").distinct()
    )
    before = _fingerprint(e)
    while True:
        e = cut_lineage(_small_star(_large_star(e)))
        after = _fingerprint(e)
        if after == before:
            return e
        before = after


def _key_of_ids(vertices: DataFrame) -> Callable[[str], Column]:
    """What stands for an id while components are searched: text takes a 64-bit hash, if no two ids share one."""
    if not isinstance(vertices.schema["id"].dataType, T.StringType):
        return F.col
    shared = vertices.groupBy(F.xxhash64("id")).agg(F.count("*").alias("n")).where("n > 1")
    return F.xxhash64 if shared.isEmpty() else F.col


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component id (smallest member id) for every vertex; ``edges`` are undirected and link vertices.

    Large-star and small-star rounds shrink every component to a star around
    its smallest vertex in O(log^2 n) rounds; each round is a few grouped
    aggregations and joins, checkpointed, and the loop stops when a round
    leaves the edge set unchanged.  Rounds move hashes instead of texts.
    """
    vertices = cut_lineage(vertices.select("id").distinct())
    key = _key_of_ids(vertices)
    stars = _star_edges(edges.select("src", "dst").dropna().select(key("src").alias("u"), key("dst").alias("v")))
    centers = stars.groupBy(F.col("u").alias("key")).agg(F.min("v").alias("center"))
    members = vertices.withColumn("key", key("id")).join(centers, "key", "left").select(
        "id", F.coalesce("center", "key").alias("center"))
    if key is F.col:
        return members.withColumnRenamed("center", "component_id")
    members = cut_lineage(members)
    smallest = members.groupBy("center").agg(F.min("id").alias("component_id"))
    return members.join(smallest, "center", "left").select("id", "component_id")


# ---------------------------------------------------------------------------
# Breadth-first hops
# ---------------------------------------------------------------------------


def hops_from(vertices: DataFrame, links: DataFrame, seed: str, checkpoint_every: int = 4) -> DataFrame:
    """Least number of directed links from ``seed`` to each reachable vertex.

    Frontier expansion: each round joins the current frontier to the links
    and removes vertices already reached; it stops when the frontier is
    empty.  An unknown seed gives no row.
    """
    links = cut_lineage(links.select("src", "dst").distinct())
    reached = vertices.select("id").where(F.col("id") == F.lit(seed)).distinct().withColumn("hops", F.lit(0))
    frontier = reached
    for depth in itertools.count(1):
        nxt = (
            frontier.join(links, frontier["id"] == links["src"]).select(F.col("dst").alias("id")).distinct()
            .join(reached.select("id"), "id", "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        if depth % checkpoint_every == 0:
            nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        if depth % checkpoint_every == 0:
            reached = cut_lineage(reached)
        frontier = nxt
    return reached.select(F.col("id").alias("artist_id"), F.col("hops").cast("int"))


# ---------------------------------------------------------------------------
# Sketches
# ---------------------------------------------------------------------------


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per ``key`` (partial sketches merge map-side)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd=rsd).alias("estimate"))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys whose row count is at least ``share`` of all rows, with their counts.

    Counting is a partial (map-side) aggregate, so each task ships one row
    per key it saw, whatever the skew; the total is a scalar subquery.
    Counts are exact, which is within any approximation bound.
    """
    total = df.agg(F.count("*")).scalar()
    return (
        df.groupBy(key).agg(F.count("*").alias("count"))
        .where(F.col("count") >= total * F.lit(share))
    )


def weight_quantiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ``value`` per ``key`` (exact for small groups)."""
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_q"),
        F.count("*").alias("edges"),
    ).select(key, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "edges")


# ---------------------------------------------------------------------------
# MinHash LSH over tag sets
# ---------------------------------------------------------------------------


def similar_sets(
    members: DataFrame,
    item: str,
    element: str,
    min_size: int = 3,
    threshold: float = 0.6,
    bands: int = 20,
    rows: int = 5,
) -> DataFrame:
    """Item pairs whose element sets have Jaccard similarity >= ``threshold``.

    Items with identical sets are collapsed first, so LSH runs over distinct
    sets.  Each set's MinHash signature (``bands * rows`` built-in
    ``xxhash64`` functions) is computed inside its own row with array
    lambdas, so nothing is exploded per hash function; the signature is cut
    into bands and sets sharing a band bucket become candidates.  A pair's exact
    Jaccard is computed in the first bucket that both share, so candidates are
    never written or shuffled and no reported pair falls below ``threshold``; a pair with Jaccard J is found with
    probability 1 - (1 - J^rows)^bands (> 0.999 at J = 0.8).
    """
    k = bands * rows
    pairs = members.select(F.col(item).alias("item"), F.col(element).alias("e")).where(
        F.col("e").isNotNull()).distinct()
    sets = pairs.groupBy("item").agg(F.sort_array(F.collect_list("e")).alias("elems")).where(
        F.size("elems") >= min_size)
    sets = cut_lineage(sets.withColumn("set_id", F.unhex(F.sha2(F.to_json("elems"), 256))))
    distinct_sets = sets.groupBy("set_id").agg(F.first("elems").alias("elems"))
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.array_min(F.transform("elems", lambda e: F.xxhash64(e, i))),
    )
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.hash(F.slice("sig", b * rows + 1, rows))
    )
    # Exploding a list of one keeps the signature a column of its own; Spark would else compute it anew for every band.
    buckets = distinct_sets.select("set_id", "elems", F.explode(F.array(signature)).alias("sig")).select(
        "set_id", "elems", F.explode(F.array(band_keys)).alias("keys")).select("set_id", "elems", "keys", F.posexplode("keys").alias("band", "bucket"))
    a, b = buckets.alias("a"), buckets.alias("b")
    first_shared = F.array_position(F.zip_with("a.keys", "b.keys", lambda x, y: x == y), True) - 1
    jaccard = F.size(F.array_intersect("a.elems", "b.elems")) / F.size(F.array_union("a.elems", "b.elems"))
    scored = a.join(
        b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.set_id") < F.col("b.set_id")) & (first_shared == F.col("a.band")) & (jaccard >= threshold)
    ).select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb"), jaccard.alias("jaccard"))
    ia = sets.select(F.col("set_id").alias("sa"), F.col("item").alias("ia"))
    ib = sets.select(F.col("set_id").alias("sb"), F.col("item").alias("ib"))
    across = scored.join(ia, "sa").join(ib, "sb").select("ia", "ib", "jaccard")
    within = sets.alias("x").join(sets.alias("y"), (F.col("x.set_id") == F.col("y.set_id"))
                                  & (F.col("x.item") < F.col("y.item"))).select(
        F.col("x.item").alias("ia"), F.col("y.item").alias("ib"), F.lit(1.0).alias("jaccard"))
    return across.unionByName(within).select(
        F.least("ia", "ib").alias("item_a"), F.greatest("ia", "ib").alias("item_b"), "jaccard")
