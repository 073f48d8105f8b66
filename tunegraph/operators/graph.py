"""The property graph as DataFrames, and fixed-length path matching.

A ``PropertyGraph`` holds one DataFrame per node label (loaded column names)
and one per edge table (``src``, ``dst`` and properties).  Path patterns are
Python values; ``match_path`` folds them into equi-joins, which Catalyst
reorders and into which it pushes the filters (a name filter reaches the
node scan, so a path search starts from the few matching nodes).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.frames import union_all
from tunegraph.functions import fold_case
from tunegraph.schema import EDGE_TABLES, EDGES_BY_NAME, NODE_TABLES

#: Node key per label under the bulk profile (songs are keyed by track id).
BULK_KEYS = {t.label: t.graph_key for t in NODE_TABLES}


class LazyTables(Mapping):
    """Named DataFrames built on first access and then reused.

    A job that touches two tables of a graph analyses only those two (and
    what they depend on), not all thirteen plans.
    """

    def __init__(self, factories: dict[str, Callable[[], DataFrame]]):
        self._factories = dict(factories)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._factories[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)


@dataclass
class PropertyGraph:
    """Nodes by label and edges by edge-table name.

    ``keys`` names the node column that edge ends refer to, per label;
    ``lower_case`` says that names, titles, albums and tags are stored so.
    """

    nodes: Mapping[str, DataFrame] = field(default_factory=dict)
    edges: Mapping[str, DataFrame] = field(default_factory=dict)
    keys: Mapping[str, str] = field(default_factory=lambda: dict(BULK_KEYS))
    lower_case: bool = False

    def node(self, label: str) -> DataFrame:
        return self.nodes[label]

    def edge(self, name: str) -> DataFrame:
        return self.edges[name]

    def text(self, value: Column | str | None) -> Column:
        """A text to compare with stored ones, in the case they are stored in."""
        c = value if isinstance(value, Column) else F.lit(value)
        return fold_case(c) if self.lower_case else c

    def tables(self) -> dict[str, DataFrame]:
        """All tables under their staging names, nodes first."""
        out = {n.name: self.nodes[n.label] for n in NODE_TABLES}
        out.update({e.name: self.edges[e.name] for e in EDGE_TABLES})
        return out


def key_as_text(c: Column) -> Column:
    """Node keys as text (years as decimal digits, NULL stays NULL)."""
    return c.cast("string")


# ---------------------------------------------------------------------------
# Path matching
# ---------------------------------------------------------------------------


#: Column that tells equal parallel edges apart while a path is matched.
COPY = "_copy"


@dataclass(frozen=True)
class Hop:
    """One step of a path: follow ``edge`` ``out`` of or ``into`` the current node."""

    edge: str
    to: str
    direction: str = "out"
    name: str | None = None  # bind edge properties as ``<name>_<prop>``


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns])


def _with_copy_number(edges: DataFrame) -> DataFrame:
    """Number the copies of equal edges from 1; copies are counted before the shuffle, so none gets hot."""
    counted = edges.groupBy(*edges.columns).agg(F.count("*").alias("_copies"))
    return counted.select(*edges.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias(COPY))


def find_nodes(g: PropertyGraph, label: str, ignore_case: bool = False, **equals) -> DataFrame:
    """Label scan with ANDed property equality, exact or after lower-casing both sides."""
    df = g.node(label)
    for prop, value in equals.items():
        if ignore_case:
            df = df.where(F.lower(F.col(prop)) == F.lower(F.lit(value)))
        else:
            df = df.where(F.col(prop) == F.lit(value))
    return df


def match_path(
    g: PropertyGraph,
    start: str,
    start_label: str,
    hops: list[Hop],
    where: Column | None = None,
    unique_edges: bool = False,
    start_nodes: DataFrame | None = None,
    properties: set[str] | None = None,
) -> DataFrame:
    """All matches of a fixed-length path, one row per match.

    Columns are ``<variable>_<property>`` for nodes and named edges.  A
    variable that occurs again closes a cycle (an equality, not a new join
    side).  With ``unique_edges`` one match never uses the same edge twice
    (nodes may repeat); parallel edges with equal values are different edges.

    ``properties`` names the variables whose node properties the caller
    reads; other variables get only their key column, taken from the edge.
    A loaded edge always has both ends loaded, so skipping those node joins
    changes no result and saves a shuffle join per skipped node.  ``None``
    binds every variable.
    """
    labels = {start: start_label}
    rows = _prefixed(start_nodes if start_nodes is not None else g.node(start_label), start)
    current = start
    steps = Counter(hop.edge for hop in hops)
    used: dict[str, list[list[str]]] = {}
    for i, hop in enumerate(hops):
        table = EDGES_BY_NAME[hop.edge]
        near, far = ("src", "dst") if hop.direction == "out" else ("dst", "src")
        near_label = table.src_label if hop.direction == "out" else table.dst_label
        far_label = table.dst_label if hop.direction == "out" else table.src_label
        if labels[current] != near_label:
            raise ValueError(f"{hop.edge} does not touch {labels[current]} on its {near} side")
        eprefix = hop.name or f"_e{i}"
        told_apart = unique_edges and steps[hop.edge] > 1
        edges = g.edge(hop.edge)
        edges = _prefixed(_with_copy_number(edges) if told_apart else edges, eprefix)
        near_key = f"{current}_{g.keys[near_label]}"
        rows = rows.join(edges, F.col(near_key) == F.col(f"{eprefix}_{near}"))
        if hop.to in labels:
            if labels[hop.to] != far_label:
                raise ValueError(f"variable {hop.to} is bound to {labels[hop.to]}, not {far_label}")
            far_key = f"{hop.to}_{g.keys[far_label]}"
            rows = rows.where(F.col(far_key) == F.col(f"{eprefix}_{far}"))
        else:
            labels[hop.to] = far_label
            far_key = f"{hop.to}_{g.keys[far_label]}"
            if properties is None or hop.to in properties:
                far_nodes = _prefixed(g.node(far_label), hop.to)
                rows = rows.join(far_nodes, F.col(far_key) == F.col(f"{eprefix}_{far}"))
            else:
                rows = rows.withColumn(far_key, F.col(f"{eprefix}_{far}"))
        if told_apart:
            cols = [f"{eprefix}_{c}" for c in [*table.columns, COPY]]
            for other in used.get(hop.edge, []):
                rows = rows.where(~F.struct(*cols).eqNullSafe(F.struct(*other)))
            used.setdefault(hop.edge, []).append(cols)
        current = hop.to
    if where is not None:
        rows = rows.where(where)
    return rows.drop(*[c for c in rows.columns if c.startswith("_e") or c.endswith(COPY)])


def edge_triplets(g: PropertyGraph) -> DataFrame:
    """Every edge with its end labels and type, keys as text; parallel edges each."""
    parts = [
        g.edge(t.name).select(
            F.lit(t.src_label).alias("src_label"),
            F.lit(t.rel_type).alias("rel_type"),
            F.lit(t.dst_label).alias("dst_label"),
            key_as_text(F.col("src")).alias("src"),
            key_as_text(F.col("dst")).alias("dst"),
        )
        for t in EDGE_TABLES
    ]
    return union_all(parts)


def edges_of_type(g: PropertyGraph, rel_type: str) -> DataFrame:
    """Bag union of the edge tables that share a relationship type, with their labels."""
    parts = [
        g.edge(t.name).select(
            F.lit(t.src_label).alias("src_label"),
            F.lit(t.dst_label).alias("dst_label"),
            "*",
        )
        for t in EDGE_TABLES
        if t.rel_type == rel_type
    ]
    return union_all(parts, allow_missing=True)
