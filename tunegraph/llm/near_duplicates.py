"""Near-duplicate texts by a forest of prefix tries over MinHash signatures.

Each tree of the forest orders the texts by a string of MinHash values.  Texts
that share a long prefix in some tree are alike (LSH forest, Bawa et al., 2005).
Prefixes are as long as they can be while a pair at the threshold shares one with
the target probability.  All texts under a prefix are compared with each other on
their full sets of word shingles: pair by pair in small groups, and block by
block in crowds, so that rows don't multiply there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.tables import in_slices, read_table, with_unique_ids
from tunegraph.operators.analytics import connected_components
from tunegraph.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Share of the pairs just at the threshold that meet in some tree; of closer pairs, more do.
TARGET_RECALL = 0.995
TREES, DEPTH = 32, 16
#: Texts under one prefix that are compared pair by pair; where there are more, they form a crowd.
SMALL_GROUP = 8
#: Texts of a crowd, about, that are compared with as many others at a time.
BLOCK = 500
#: MinHash values of a text; each tree starts at its own and runs on into those of the next trees.
VALUES = 256
#: Candidates whose sketches agree in this much less than the threshold aren't verified: four standard deviations.
SLACK = 0.15
WORD = re.compile(r"\w+")
_RANDOM = np.random.default_rng(20_240_601)
FACTORS = _RANDOM.integers(1 << 31, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _RANDOM.integers(0, 1 << 32, VALUES, dtype=np.uint32)
PICKS = (np.arange(TREES)[:, None] * (VALUES // TREES) + np.arange(DEPTH)) % VALUES
SKETCH = [f"bits_{i}" for i in range(VALUES // 64)]


def shortest_prefix(similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """The longest prefix that a pair of this similarity shares in some tree with the target probability."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the different runs of five words, case ignored; a shorter text is one run."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64)
    runs = {" ".join(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}
    return np.sort(np.fromiter((xxhash.xxh3_64_intdigest(r) for r in runs), np.uint64, len(runs)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, a row each."""
    values = np.concatenate(sets)
    values = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    found = np.empty((len(sets), VALUES), np.uint32)
    for i, (factor, offset) in enumerate(zip(FACTORS, OFFSETS, strict=True)):
        found[:, i] = np.minimum.reduceat(values * factor + offset, starts)
    return found


def prefix_keys(signature: np.ndarray, length: int) -> np.ndarray:
    """Per text, a key for its prefix of this length in each tree."""
    key = np.tile(np.arange(1, TREES + 1, dtype=np.uint64) << np.uint64(40), (len(signature), 1))
    for depth in range(length):
        key = (key ^ signature[:, PICKS[:, depth]]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32()), pa.array(values.ravel()))


def _sketch(rows: DataFrame, length: int) -> DataFrame:
    """``set_key`` (equal for equal shingle sets), ``keys`` of prefixes, and a bit of each MinHash value."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_slices(batches):
            sets = [shingles(t.as_py()) for t in b["text"]]
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                found = signatures([sets[i] for i in full])
                bits = np.packbits(found * np.uint32(0x9E3779B1) >> np.uint32(31) != 0, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [b["row_id"].take(pa.array(full, pa.int64())),
                     pa.array([xxhash.xxh3_128_digest(sets[i].tobytes()) for i in full], pa.binary()),
                     _lists(prefix_keys(found, length)),
                     *(pa.array(bits[:, i]) for i in range(len(SKETCH)))],
                    ["row_id", "set_key", "keys", *SKETCH],
                )

    return rows.select("row_id", F.col("row.text").alias("text")).mapInArrow(
        sketch, "row_id long, set_key binary, keys array<long>, " + ", ".join(f"{b} long" for b in SKETCH)
    )


def _groups(texts: DataFrame) -> DataFrame:
    """Each text under each prefix (``key``) that it shares, with the ``size`` of the group."""
    under = texts.select("row_id", F.explode("keys").alias("key"), *SKETCH)
    sizes = under.groupBy("key").agg(F.count("*").alias("size"), F.min("row_id").alias("first")).where("size > 1")
    return cut_lineage(under.join(sizes, "key"))


def _crowds(groups: DataFrame) -> DataFrame:
    """``crowd_id`` of every text in a large group; groups with a text in common form one crowd."""
    large = groups.where(F.col("size") > SMALL_GROUP)
    return cut_lineage(connected_components(
        large.select(F.col("row_id").alias("id")), large.select(F.col("row_id").alias("src"), F.col("first").alias("dst"))
    ).select(F.col("id").alias("row_id"), F.col("component_id").alias("crowd_id")))


def _may_link(similarity: float) -> Column:
    """Whether the sketches of ``one`` and ``other`` allow for this similarity; unlike values differ in every second bit."""
    differing = sum((F.bit_count(F.col(f"one.{b}").bitwiseXOR(F.col(f"other.{b}"))) for b in SKETCH), F.lit(0))
    return differing <= VALUES * (1 - similarity + SLACK) / 2


def _pairs(groups: DataFrame, crowds: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of texts that share a small group and aren't in one crowd, where all are compared anyway."""
    small = groups.where(F.col("size") <= SMALL_GROUP).join(crowds, "row_id", "left")
    text = F.struct("row_id", "crowd_id", *SKETCH)
    met = small.select("key", text.alias("one")).join(
        small.select(F.col("key").alias("same_key"), text.alias("other")),
        (F.col("key") == F.col("same_key")) & (F.col("one.row_id") < F.col("other.row_id"))
        & ~F.coalesce(F.col("one.crowd_id") == F.col("other.crowd_id"), F.lit(False)) & _may_link(similarity),
    )
    return met.select(F.col("one.row_id").alias("a"), F.col("other.row_id").alias("b")).distinct()


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """``row_id``, ``shingles`` and their number, ``size``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, text in enumerate(b["text"]):  # one at a time, as a text may be very long
                found = shingles(text.as_py()).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [b["row_id"].slice(i, 1), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found)),
                     pa.array([len(found)], pa.int32())], ["row_id", "shingles", "size"])

    return texts.mapInArrow(split, "row_id long, shingles array<long>, size int")


def _verified(candidates: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The candidates whose sets of shingles have at least this similarity."""
    pairs = cut_lineage(candidates)
    # Planned the same way at any size; a few candidates today would otherwise hide the shuffle of tomorrow.
    involved = pairs.select(F.explode(F.array("a", "b")).alias("row_id")).distinct().hint("merge")
    sets = cut_lineage(_shingle_sets(
        rows.select("row_id", F.col("row.text").alias("text")).join(involved, "row_id", "left_semi")))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(
            F.col("row_id").alias(side), F.col("shingles").alias(f"of_{side}"), F.col("size").alias(f"size_{side}")), side)
    both = F.size(F.array_intersect("of_a", "of_b"))
    alike = both / (F.col("size_a") + F.col("size_b") - both) >= similarity
    return cut_lineage(pairs.where(alike).select("a", "b"))


def _alike(sets: pa.ListArray, first: int, start: int, similarity: float) -> np.ndarray:
    """Which of the ``first`` texts are alike to those from ``start`` on."""
    values, places = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    sizes = sets.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    found = np.zeros((len(sizes), len(sizes)), bool)
    held = np.zeros(len(values), bool)
    if start == len(sizes):
        return found
    others = places[ends[start] - sizes[start] :]
    starts = ends[start:] - sizes[start:] - (ends[start] - sizes[start])
    for i in range(first):
        own = places[ends[i] - sizes[i] : ends[i]]
        held[own] = True
        both = np.add.reduceat(held[others], starts, dtype=np.int64)
        held[own] = False
        found[i, start:] = both >= similarity * (sizes[i] + sizes[start:] - both)
    np.fill_diagonal(found, False)
    return found | found.T


def _linked_in_crowds(crowds: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """For every text of a crowd, its number of ``links`` and a text (``peer``) that they connect it to.

    Crowds are cut into blocks, and every two blocks are compared in a group of
    their own.  A text is thus copied once per block of its crowd, not per pair.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("block").combine_chunks()
        ids, low, high = table["row_id"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        of_low = int((table["block"].to_numpy() == low).sum())
        alike = _alike(table["shingles"].combine_chunks(), of_low, 0 if low == high else of_low, similarity)
        np.fill_diagonal(alike, True)
        labels = np.arange(len(ids))
        while ((lower := np.where(alike, labels, len(ids)).min(axis=1)) != labels).any():
            labels = lower
        return pa.table({"row_id": ids, "links": alike.sum(axis=1) - 1, "peer": ids[labels]})

    blocks = crowds.groupBy("crowd_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = crowds.join(blocks, "crowd_id").withColumn("block", F.pmod(F.xxhash64("row_id"), "blocks").cast("int"))
    sets = _shingle_sets(rows.select("row_id", F.col("row.text").alias("text")).join(crowds, "row_id", "left_semi"))
    met = placed.join(sets, "row_id").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(
        "crowd_id", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "row_id", "block", "shingles"
    ).groupBy("crowd_id", "low", "high").applyInArrow(compare, "row_id long, links long, peer long")


def _linked(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``component_id`` and number of ``links`` of every text that is linked to another."""
    groups = _groups(texts)
    crowds = _crowds(groups)
    pairs = _verified(_pairs(groups, crowds, similarity), rows, similarity)
    one_each = pairs.select(F.col("a").alias("row_id"), F.lit(1).cast("long").alias("links"), F.col("b").alias("peer"))
    links = cut_lineage(_linked_in_crowds(crowds, rows, similarity).where("links > 0").unionByName(one_each).unionByName(
        one_each.select(F.col("peer").alias("row_id"), "links", F.col("row_id").alias("peer"))))
    classes = connected_components(
        links.select(F.col("row_id").alias("id")), links.select(F.col("row_id").alias("src"), F.col("peer").alias("dst"))
    ).select(F.col("id").alias("row_id"), "component_id")
    return classes.join(links.groupBy("row_id").agg(F.sum("links").alias("links")), "row_id")


def match_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every row of ``docs``, packed in ``row``, with its class of near-duplicates.

    Texts are linked when their sets of five-word shingles have at least this
    Jaccard similarity, and a class is what links connect.  ``class_id`` is the
    smallest ``row_id`` in the class (the ``doc_id``, where that is unique),
    and ``links`` counts the different texts to which the row's text is linked
    directly.  Rows with the same shingles share a class without a link.  Null texts and texts without words are alone in theirs.
    An empty table gives no rows.
    """
    rows = with_unique_ids(docs)
    sketches = cut_lineage(_sketch(rows, shortest_prefix(similarity)))
    sets = cut_lineage(sketches.groupBy("set_key").agg(F.min("row_id").alias("text_id")))
    texts = cut_lineage(sketches.join(sets.select(F.col("text_id").alias("row_id")), "row_id", "left_semi"))
    linked = cut_lineage(_linked(rows, texts, similarity).withColumnRenamed("row_id", "text_id"))
    members = sketches.select("row_id", "set_key").join(sets, "set_key").join(linked, "text_id", "left").select(
        "row_id", F.coalesce("component_id", "text_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
    return rows.join(members, "row_id", "left").select(
        "row_id", "row", F.coalesce("class_id", "row_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class, with its own columns."""
    return match_near_duplicates(docs, similarity).where("row_id = class_id").select("row.*")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and its number of links."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return match_near_duplicates(docs).select("row.doc_id", "class_id", "links")
