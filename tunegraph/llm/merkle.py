"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row is a leaf of the tree of its group, and the groups' roots are the
leaves of one more tree.  Trees are worked through in blocks by time-forward
processing: a priority queue ordered by node label delivers the digests of
children to their parents; a second sweep in reverse order delivers to each
node what its proof has in common with its parent's.  A block is one group of a
shuffle, which takes the queue's place between blocks, so no task ever holds
more than a block, however large a tree is.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tunegraph.llm.tables import read_table, with_running_totals
from tunegraph.session import cut_lineage

#: A block spans so many levels, hence up to 2**BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
#: Where the sibling stands in a step of a proof; a node without one is hashed alone.
LEFT, RIGHT, NONE = 0, 1, 2
STEP_BYTES = 33
NODE = "tree string, place long, size long, digest binary"


def _node(children: list[bytes]) -> bytes:
    """Digests enter their parent's digest as lower-case hexadecimal text."""
    return hashlib.sha256(b"".join(c.hex().encode() for c in children)).digest()


def sweep_up(leaves: list[bytes], height: int) -> dict[tuple[int, int], bytes]:
    """Digests of all nodes up to this height, by level and place in it."""
    queue = [(0, place, 0, digest) for place, digest in enumerate(leaves)]
    digests = {}
    while queue:
        label, received = queue[0][:2], []
        while queue and queue[0][:2] == label:
            received.append(heapq.heappop(queue)[3])
        level, place = label
        digests[label] = _node(received) if level else received[0]
        if level < height:
            heapq.heappush(queue, (level + 1, place // 2, place % 2, digests[label]))
    return digests


def sweep_down(digests: dict[tuple[int, int], bytes], above: bytes) -> dict[tuple[int, int], bytes]:
    """The proof of every node; ``above`` is that of the topmost one."""
    proofs = {}
    for level, place in sorted(digests, reverse=True):
        parent = proofs.get((level + 1, place // 2))
        if parent is None:
            proofs[level, place] = above
            continue
        sibling = digests.get((level, place ^ 1))
        side = NONE if sibling is None else LEFT if place % 2 else RIGHT
        proofs[level, place] = bytes([side]) + (sibling or bytes(STEP_BYTES - 1)) + parent
    return proofs


def fold(digest: bytes, proof: bytes) -> bytes:
    """The root that a leaf and its proof lead to."""
    for at in range(0, len(proof), STEP_BYTES):
        side, sibling = proof[at], proof[at + 1 : at + STEP_BYTES]
        digest = _node([digest] if side == NONE else [sibling, digest] if side == LEFT else [digest, sibling])
    return digest


def siblings(proof: bytes) -> list[bytes]:
    """The digests in a proof, from the leaf's level to the root's."""
    steps = (proof[at : at + STEP_BYTES] for at in range(0, len(proof), STEP_BYTES))
    return [s[1:] for s in steps if s[0] != NONE]


def _block_nodes(block: pa.Table, levels: int) -> dict[tuple[int, int], bytes]:
    """Digests in one block; a tree that fits into it ends with its root."""
    size = block["size"][0].as_py()
    return sweep_up(block["digest"].to_pylist(), min((size - 1).bit_length(), levels))


def _climb(block: pa.Table, levels: int) -> pa.Table:
    """The topmost node of a block."""
    block = block.sort_by("place")
    digests = _block_nodes(block, levels)
    return pa.table({
        "tree": block["tree"][:1], "place": [block["place"][0].as_py() >> levels],
        "size": [((block["size"][0].as_py() - 1) >> levels) + 1], "digest": [digests[max(digests)]],
    })


def _descend(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The proofs of a block's leaves."""
    block = block.sort_by("place")
    proofs = sweep_down(_block_nodes(block, levels), above["proof"][0].as_py())
    return block.append_column("proof", pa.array([proofs[0, i] for i in range(len(block))], pa.binary()))


def _by_block(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.shiftright("place", levels))


def _climb_all(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves, the topmost nodes of their blocks, and so on until every tree has one node left."""
    layers = [leaves]
    while not layers[-1].where("size > 1").isEmpty():
        blocks = _by_block(layers[-1].select("tree", "place", "size", "digest"), levels)
        layers.append(cut_lineage(blocks.applyInArrow(lambda block: _climb(block, levels), NODE)))
    return layers


def _descend_all(layers: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """Add ``proof`` to the leaves; ``proofs`` has those of the roots, by ``tree`` and ``place``."""
    for layer in reversed(layers[:-1]):
        schema = StructType([*layer.schema.fields, StructField("proof", BinaryType())])
        above = proofs.select("tree", "place", "proof").groupBy("tree", "place")
        pairs = _by_block(layer, levels).cogroup(above)
        proofs = cut_lineage(pairs.applyInArrow(lambda block, top: _descend(block, top, levels), schema))
    return proofs


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its tree and the tree's ``size``."""
    counted = cut_lineage(with_running_totals(rows, ["tree", *order], {}))
    trees = counted.groupBy("tree").agg(F.min("row_index").alias("start"), F.count("*").alias("size"))
    return cut_lineage(
        counted.join(trees, "tree").withColumn("place", F.col("row_index") - F.col("start")).drop("row_index", "start")
    )


def digest_of(*values: Column) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def build_manifest(
    rows: DataFrame, digest: Column, group: Column, order: Column, keep: list[Column], levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Every row's ``leaf``, the ``subroot`` of its group, the ``root`` and its ``proof``.

    Leaves are in the order of ``order``, nulls first; rows that share it follow
    each other by digest, so repeated rows are leaves of their own.  Groups are
    ordered by name, null first.  Parents have two children, the last one of a
    level possibly one.  ``keep`` names what else of a row is returned, packed in
    ``row``, so that its names can't clash with these.  An empty table gives no rows.
    """
    # A prefix sets the null group apart from all names and puts it first.
    tree = F.coalesce(F.concat(F.lit("1"), group.cast("string")), F.lit("0"))
    leaves = _placed(
        rows.select(tree.alias("tree"), order.alias("sort_key"), digest.alias("digest"), F.struct(*keep).alias("row")),
        ["sort_key", "digest"],
    ).drop("sort_key")
    layers = _climb_all(leaves, levels)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group_tree"), "digest")
    groups = _climb_all(_placed(subroots, ["group_tree"]), levels)
    top = groups[-1].withColumn("proof", F.lit(b""))
    proven = _descend_all(groups, top, levels)
    roots = proven.select(F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    proofs = _descend_all(layers, layers[-1].join(roots, "tree").withColumnRenamed("above", "proof"), levels)
    return (
        proofs.select("tree", "row", F.col("digest").alias("leaf"), "proof")
        .join(roots.select("tree", "subroot"), "tree")
        .join(F.broadcast(groups[-1].select(F.col("digest").alias("root"))))
        .drop("tree")
    )


@F.arrow_udf(BinaryType())
def folded(leaves: pa.Array, proofs: pa.Array) -> pa.Array:
    """The root that each leaf leads to by its proof."""
    return pa.array([fold(a.as_py(), b.as_py()) for a, b in zip(leaves, proofs, strict=True)], pa.binary())


@F.arrow_udf(BinaryType())
def proof_digest(proofs: pa.Array) -> pa.Array:
    """One digest for all siblings in a proof."""
    return pa.array([_node(siblings(p.as_py())) for p in proofs], pa.binary())


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents by language, and whether they expose a changed length in a seventh of them."""
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    before, after = ("doc_id", "source", "lang"), ("text",)
    longer = digest_of(*map(F.col, before), F.col("n_chars") + 1, *map(F.col, after))
    manifest = build_manifest(
        docs, digest_of(*map(F.col, (*before, "n_chars", *after))), F.col("lang"), F.col("doc_id"),
        [F.col("doc_id"), F.when(changed, longer).alias("tampered")],
    )
    hex_of = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "folded_root", "proof_sha256")}
    return (
        manifest.withColumn("proof_sha256", proof_digest("proof"))
        .withColumn("folded_root", folded(F.coalesce("row.tampered", "leaf"), "proof"))
        .select("row.doc_id", *(hex_of[c].alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
                (F.col("folded_root") == F.col("root")).alias("verified"))
    )
