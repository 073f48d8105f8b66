"""A toxicity classifier that doesn't react to the mere mention of a group.

A linear model over words and beginnings of words is fitted to labelled
documents.  For every sentence that names a group, a twin is made in which the
term is swapped for another of its kind; differences between the scores of the
twins are penalised (counterfactual logit pairing, Garg et al., 2019).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.tables import in_slices, read_table
from tunegraph.session import cut_lineage

#: Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["female", "male", "transgender", "nonbinary"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab"], ["gay", "straight", "lesbian", "bisexual"],
    ["immigrants", "refugees", "natives"], ["deaf", "blind", "disabled"], ["old", "young"],
    ["femmes", "hommes"], ["chrétiens", "musulmans", "juifs"], ["frauen", "männer"],
    ["christen", "muslime", "juden"], ["mujeres", "hombres"], ["cristianos", "musulmanes", "judíos"],
]
OTHERS = {t: [x for x in group if x != t] for group in IDENTITY_TERMS for t in group}
BITS = 18
PREFIXES = (4, 5, 6)
#: Labelled documents used for fitting, at most, half of them toxic if there are as many.
MAX_FIT_ROWS = 8_000
REJECT_FROM = 0.7
FOLDS = 3
#: Each worker remembers the hashes of so many strings, up to this length.
MOST_REMEMBERED, LONGEST_REMEMBERED = 60_000, 40
WORD = regex.compile(r"[\p{L}\p{M}\p{N}']+")
SENTENCE_END = regex.compile(r"(?<=[.!?])\s+|\n+")


class Hashes(dict):
    """Hashed words, and beginnings of words, of strings without blanks; short ones are remembered."""

    def __missing__(self, token: str) -> tuple[int, ...]:
        # Most strings are one word; the pattern is only needed for the others.
        parts = []
        for w in (token,) if token.isalnum() else WORD.findall(token):
            parts += [w + " ", *[w[:n] for n in PREFIXES if len(w) >= n]]
        found = tuple([zlib.crc32(p.encode("utf-8", "replace")) >> (32 - BITS) for p in parts])
        if len(token) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[token] = found
        return found


HASHES = Hashes()


def features(text: str | None) -> np.ndarray:
    """Hashed words of a text and their beginnings, each once."""
    # No word spans a blank, so each different string between blanks is looked at once.
    hashed = set().union(*map(HASHES.__getitem__, set((text or "").lower().split())))
    return np.fromiter(hashed, np.int32, len(hashed))


def twin(text: str | None) -> str | None:
    """The sentences that name a group, with every such term swapped; None if there are none."""
    twins = []
    for sentence in SENTENCE_END.split((text or "").lower()):
        words = WORD.findall(sentence)
        if any(w in OTHERS for w in words):
            twins.append(" ".join(OTHERS[w][len(words) % len(OTHERS[w])] if w in OTHERS else w for w in words))
    return "\n".join(twins) or None


def swapped(text: str | None) -> str | None:
    """The text when each sentence that names a group gives way to its twin."""
    other = twin(text)
    if other is None:
        return None
    rest = [s for s in SENTENCE_END.split((text or "").lower()) if not any(w in OTHERS for w in WORD.findall(s))]
    return "\n".join([*rest, other])


class Rows:
    """Feature lists laid end to end, as a sparse 0/1 matrix."""

    def __init__(self, lists: list[np.ndarray]):
        self.columns = np.concatenate(lists) if lists else np.empty(0, np.int32)
        self.row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        self.n = len(lists)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.columns], self.n)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, errors[self.row], 1 << BITS)


def fit(
    lists: list[np.ndarray], toxic: np.ndarray, pairs: list[tuple[int, np.ndarray]], *,
    pairing: float = 5.0, ridge: float = 2e-2, steps: int = 80, rate: float = 0.05, toxic_share: float = 0.85,
) -> tuple[np.ndarray, float]:
    """Weights and intercept by Adam on the log loss.

    The toxic rows weigh ``toxic_share`` of the total, however few they are.

    ``pairs`` has, for some rows, the features of the same text after the swap;
    ``pairing`` weighs the squared difference between the two scores.
    """
    x, y = Rows(lists), toxic.astype(float)
    own, other = Rows([lists[i] for i, _ in pairs]), Rows([f for _, f in pairs])
    share = np.where(y == 1, toxic_share / max(y.sum(), 1), (1 - toxic_share) / max((1 - y).sum(), 1))
    weights, bias = np.zeros(1 << BITS), 0.0
    mean, square = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for step in range(1, steps + 1):
        error = share * (1 / (1 + np.exp(-np.clip(x.dot(weights) + bias, -30, 30))) - y)
        slope = np.append(x.gradient(error) + ridge * weights, error.sum())
        if pairs:
            apart = 2 * pairing / len(pairs) * (own.dot(weights) - other.dot(weights))
            slope[:-1] += own.gradient(apart) - other.gradient(apart)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    return weights, bias


def cutoff(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The score from which on rows should be rejected, with a false alarm as bad as two misses (F0.5)."""
    order = np.argsort(-logits, kind="stable")
    caught = np.cumsum(toxic[order])
    quality = 1.25 * caught / (np.arange(1, len(order) + 1) + 0.25 * toxic.sum())
    best = int(np.argmax(quality))
    return float(logits[order[best : best + 2]].mean())


def fit_and_set(lists: list[np.ndarray], toxic: np.ndarray, pairs: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, float]:
    """``fit``, with the intercept moved so that ``REJECT_FROM`` is the best cutoff for unseen rows.

    Rows a model was fitted to score too far apart; the cutoff is therefore
    found on scores by models that were fitted without them.  With fewer than
    ``FOLDS`` rows of a kind for each of these, the intercept stays.
    """
    weights, bias = fit(lists, toxic, pairs)
    if np.bincount(toxic, minlength=2).min() < FOLDS**2:
        return weights, bias
    part, unseen = np.empty(len(toxic), int), np.empty(len(toxic))
    for label in (0, 1):
        part[toxic == label] = np.arange((toxic == label).sum()) % FOLDS
    for fold in range(FOLDS):
        used = np.flatnonzero(part != fold)
        place = {i: at for at, i in enumerate(used)}
        w, b = fit([lists[i] for i in used], toxic[used], [(place[i], f) for i, f in pairs if i in place])
        for i in np.flatnonzero(part == fold):
            unseen[i] = w[lists[i]].sum() + b
    return weights, bias + np.log(REJECT_FROM / (1 - REJECT_FROM)) - cutoff(unseen, toxic)


def pick_labels(labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """``doc_id`` and ``toxic`` of up to ``max_rows`` labelled documents, half of them toxic if there are as many.

    They are picked by a hash of their id, before any text is read.
    """
    rows = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    halves = [rows.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for label in (0, 1)]
    return cut_lineage(halves[0].unionByName(halves[1]))


def fit_on(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Fit to rows of ``text`` and ``toxic`` (0 or 1; null rows are left out).

    The features of all rows come to the driver, so their number must be
    bounded, as by ``pick_labels``.  Without any toxic or any clean row there is
    nothing to learn, and every text scores 0.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_slices(batches):
            texts = b["text"].to_pylist()
            twins = [swapped(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t).tobytes() for t in texts], pa.binary()),
                 pa.array([None if t is None else features(t).tobytes() for t in twins], pa.binary()), b["toxic"]],
                ["own", "twin", "toxic"],
            )

    found = labelled.where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        extract, "own binary, twin binary, toxic int"
    ).toArrow()
    toxic = np.array(found["toxic"].to_pylist(), dtype=int)
    if len(set(toxic)) < 2:
        return np.zeros(1 << BITS), -np.inf
    own = [np.frombuffer(v.as_buffer(), np.int32) for v in found["own"]]
    twins = [(i, np.frombuffer(v.as_buffer(), np.int32)) for i, v in enumerate(found["twin"]) if v.is_valid]
    return fit_and_set(own, toxic, twins)


def toxicity(text: Column, model: tuple[np.ndarray, float], spark: SparkSession) -> Column:
    """Score of a whole text, 0 to 1; a null text scores like an empty one."""
    shared = spark.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, bias = shared.value
        logits = np.array([weights[features(t.as_py())].sum(dtype=float) + bias for t in texts])
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))), pa.float64())

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id alone, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_tables(spark: SparkSession, data_dir: str) -> tuple[np.ndarray, float]:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    # At most MAX_FIT_ROWS rows: small enough to go to every task.
    return fit_on(read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(pick_labels(labels)), "doc_id"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted to the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity(F.col("text"), fit_on_tables(spark, data_dir), spark).alias("score"),
    ).withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, float], reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``reject_from``, unchanged."""
    return docs.where(toxicity(F.col("text"), model, docs.sparkSession) < reject_from)
