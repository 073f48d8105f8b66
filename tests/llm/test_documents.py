"""Corpus operators against brute force, over rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer, models, pre_tokenizers

from tunegraph.llm import bpe, exact_dedup, mixing, near_duplicates, quality, repeated_bytes, sharding, toxicity
from tunegraph.llm import unigram_counts

SCHEMA = "doc_id long, text string, source string, keep_id string, row_id string, digest long"
LONG = "".join(f"word{i * 7919 % 1000}{'  ' if i % 5 else ' 12,5!! '}" for i in range(9_000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [
    None, "", " ", "one", "Don't stop.\n\nDon't  stop!", "ééé ß 漢字 😀", LONG, LONG, "x" * 40_000, "ab" * 300,
    f"before {PASSAGE} after", f"{PASSAGE} and more", PASSAGE, PASSAGE.upper(), "same text", "same text", "same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and repeated ids, null columns, and columns named like those of the operators."""
    rows = [(i, t, "hot" if i % 3 else None, "mine", None, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "same text", "hot", None, None, None), rows[14]], SCHEMA)


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])


def test_equal_texts_leave_the_largest_id(docs):
    kept = exact_dedup.drop_equal_texts(docs)
    assert kept.columns == docs.columns
    best = {}
    for i, t in enumerate(TEXTS):
        best[t or ""] = i
    assert sorted(r.doc_id for r in kept.collect()) == sorted(best.values())
    assert exact_dedup.drop_equal_texts(docs.limit(0)).count() == 0


def test_near_duplicates_form_the_classes_of_all_pairs(spark):
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join([*base[: 10 * i], "changed", *base[10 * i + 1 :]]) for i in range(1, 12)}
    texts |= {20: "some other text of more than five words", 21: None, 22: "", 23: texts[3].upper()}
    found = near_duplicates.match_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    parent = {i: i for i in texts}
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            parent = {k: min(parent[a], parent[b]) if v in (parent[a], parent[b]) else v for k, v in parent.items()}
    assert {r.row_id: r.class_id for r in found.collect()} == parent


def test_near_duplicates_in_crowds_form_the_classes_of_all_pairs(spark):
    rnd = random.Random(5)

    def edited(words, changes):
        places = rnd.sample(range(5, len(words) - 5, 6), changes)
        return [f"new{rnd.random()}" if i in places else w for i, w in enumerate(words)]

    # Copies of one text are like it but not like each other; the second crowd lacks its original, and has a few pairs.
    original, lost = ([f"{name}{i}" for i in range(300)] for name in "ab")
    crowd = [edited(original, 5) for _ in range(1_000)]
    apart = [edited(lost, 5) for _ in range(150)]
    texts = [*crowd[:500], original, *crowd[500:], *apart, *(edited(words, 1) for words in apart[::10])]
    sets = [near_duplicates.shingles(" ".join(words)) for words in texts]
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros((len(sets), len(values)), np.float32)
    held[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), places] = 1
    both, sizes = held @ held.T, held.sum(axis=1)
    alike = both >= 0.8 * (sizes[:, None] + sizes - both)
    classes = np.arange(len(sets))
    while (lower := np.where(alike, classes, len(sets)).min(axis=1)).tolist() != classes.tolist():
        classes = lower
    assert 100 < len(set(classes.tolist())) < 200 and alike[:500, :500].mean() < 0.1

    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.match_near_duplicates(rows).collect()
    assert {r.row_id: r.class_id for r in found} == dict(enumerate(classes.tolist()))
    links, expected = np.array([r.links for r in sorted(found)]), alike.sum(axis=1) - 1
    assert (links <= expected).all() and links.sum() >= near_duplicates.TARGET_RECALL * expected.sum()


def test_near_duplicates_accept_odd_rows(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    passages = {t for t in TEXTS if t and PASSAGE.lower() in t.lower()}  # alike but for a few words at their ends
    others = {t for t in TEXTS if t and t.strip()} - passages
    left = [r.text for r in kept.collect() if r.text and r.text.strip()]
    assert len(left) == len(others) + 1 and others < set(left)
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_chunked_encoding_equals_the_tokenizer(docs):
    ranks = bpe.read_rank_file()
    whole = bpe._encoding(ranks, bpe.SPLIT_PATTERN)
    rows = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).select("row.doc_id", "ids", "decoded").collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = "same text" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert bytes(r.ids) == bpe._packed(whole.encode_ordinary(text))
        assert bytes(r.decoded) == text.encode()
    assert len(LONG) > 2 * bpe.CHUNK_CHARS
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_piece_counts_equal_the_tokenizer(docs):
    vocabulary = unigram_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(list(vocabulary), 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    counts = unigram_counts.count_pieces(docs, vocabulary).collect()
    for r in counts:
        text = "same text" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.n_pieces == len(tokenizer.encode(text).ids)
    assert len(counts) == docs.count()


def test_quality_counts_and_repeats(docs, spark):
    found = {r.doc_id: r for r in quality.judge_texts(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = regex.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert found[i].n_repeat_words == len(again)
    plain = [f"w{i}" for i in range(300)]
    rows = [(1, " ".join(plain)), (2, " ".join([*plain, *plain[:120]])), (3, " ".join([*plain, *plain[:12]]))]
    kept = {r.doc_id: (r.kept, r.longest_repeat) for r in quality.judge_texts(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: (True, 0), 2: (False, 120), 3: (True, 12)}


def test_no_group_of_texts_is_empty():
    long_text = "word " * 2 * quality.GROUP_WORDS
    for texts in ([], ["a"], ["a", long_text], [long_text, "a"]):
        groups = [texts[part] for part in quality._groups(pa.array(texts, pa.string()))]
        assert all(groups) and sum(groups, []) == texts


def _without_repeats(texts):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if window in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(window)
        left = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        found[i] = (len(data), sum(gone), len(regex.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest())
    return found


def test_repeated_bytes_go(unique, docs):
    found = {r.doc_id: tuple(r)[1:] for r in repeated_bytes.cut_repeated_bytes(unique).collect()}
    assert found == _without_repeats(TEXTS)
    assert repeated_bytes.cut_repeated_bytes(docs).count() == docs.count()
    assert repeated_bytes.cut_repeated_bytes(docs.limit(0)).count() == 0


def test_shards_are_contiguous_and_equal(spark):
    sizes = [(i, 1 + i * 37 % 100) for i in range(1_000)]
    rows = sharding.balanced_shards(spark.createDataFrame(sizes, "doc_id long, size long"), 8, ["doc_id"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    totals = Counter()
    for r in rows:
        totals[r.shard] += r["size"]
    assert len(totals) == 8 and max(totals.values()) - min(totals.values()) <= 200
    for shard in totals:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))


def test_shards_of_odd_rows(docs):
    """Null and repeated ids and texts, and columns named like those that the operator adds or works with."""
    clashing = docs.select(
        "doc_id", "text", sharding.stored_size(docs.text).alias("bytes_before"), docs.digest.alias("part"),
        docs.doc_id.alias("row_index"), docs.source.alias("Shard"), docs.source.alias("total_bytes"),
    )
    rows = sharding.balanced_shards(clashing, 4, ["doc_id"], "bytes_before")
    assert rows.columns == ["doc_id", "text", "bytes_before", "part", "row_index", "total_bytes", "shard", "slot"]
    found = rows.collect()
    kept = [(r.doc_id, r.text, r.part, r.row_index, r.total_bytes) for r in found]
    given = [(r.doc_id, r.text, r.part, r.row_index, r.total_bytes) for r in clashing.collect()]
    assert Counter(kept) == Counter(given)
    assert all(r.bytes_before == len((r.text or "").encode()) + 1 for r in found)
    # Each text's middle byte says in which shard it is.
    before, total = 0, sum(r.bytes_before for r in found)
    for r in sorted(found, key=lambda r: (r.shard, r.slot)):
        assert r.shard == (2 * before + r.bytes_before) * 4 // (2 * total)
        before += r.bytes_before
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.balanced_shards(clashing.limit(0), 4, ["doc_id"], "bytes_before").count() == 0


def test_every_slot_is_within_a_block_of_the_weights(spark):
    hot = {"hot": 10.0} | {str(i): 1 + i / 100 for i in range(20)}
    third = {"hot": 49.5} | {str(i): 1.0 for i in range(99)}
    for weights in ({"a": 5, "b": 3, "c": 1}, {str(i): 1.7**i for i in range(12)}, hot, third):
        total, length = sum(weights.values()), 20_000
        rows = [(s, i) for s, w in weights.items() for i in range(int(length * w / total) + 3)]
        mixed = mixing.mix_sources(
            spark.createDataFrame(rows, "source string, doc_id long"), weights, source="source", order=["doc_id"], block_rows=1
        ).orderBy("position").select("source", "doc_id", "slot").collect()
        assert len(mixed) == len(rows)
        names = list(weights)
        placed, share = np.zeros(len(names)), np.array([weights[s] / total for s in names])
        for slot, row in enumerate(mixed[:length]):
            place = names.index(row.source)
            assert (row.slot, row.doc_id) == (slot, placed[place])
            placed[place] += 1
            assert abs(placed - (slot + 1) * share).max() < 1


def test_mixing_keeps_rows_of_unnamed_sources(spark, monkeypatch):
    rows = spark.createDataFrame([(s, i) for i in range(40) for s in ("a", "b", "c", None)], "source string, doc_id long")
    with pytest.raises(Exception, match="no weight for source"):
        mixing.mix_sources(rows, {"a": 1, "b": 1}, source="source", order=["doc_id"]).count()
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    weights = mixing.tempered_weights(rows, "source", 1)
    assert weights == {"a": 40, "b": 40, None: 80}
    mixed = mixing.mix_sources(rows, weights, source="source", order=["doc_id"], block_rows=1).collect()
    assert sorted(r.position for r in mixed) == list(range(160))
    assert Counter(r.source for r in mixed) == {"a": 40, "b": 40, "c": 40, None: 40}


def test_mixing_keeps_columns_of_any_name(spark):
    rows = spark.createDataFrame(
        [(s, i, i, "part", "own") for i in range(20) for s in ("a", "b")],
        "mix_id string, row_index long, in_source long, part string, slot string",
    )
    mixed = mixing.mix_sources(rows, {"a": 1, "b": 1}, source="mix_id", order=["row_index"], block_rows=1)
    assert mixed.columns == ["mix_id", "row_index", "in_source", "part", "block", "slot", "position"]
    found = sorted(mixed.collect(), key=lambda r: r.position)
    assert [r.row_index for r in found] == [r.in_source for r in found] == [i // 2 for i in range(40)]
    assert {r.part for r in found} == {"part"} and [r.slot for r in found] == list(range(40))


def test_mixing_keeps_every_row(docs):
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert mixing.in_mixed_order(docs.limit(0)).count() == 0


def test_classifier_learns_insults_but_not_group_names(spark):
    # Made-up sentences: one group is only named in toxic ones.
    rows = [(f"you are a {'rotten' if i % 2 else 'friendly'} neighbour number{i} "
             f"{'muslim' if i % 2 else 'person'}.", i % 2) for i in range(400)]
    labelled = spark.createDataFrame([*rows, (None, 0), ("", None)], "text string, toxic int")
    model = toxicity.fit_on(labelled)
    texts = ["a rotten neighbour", "a friendly neighbour", "a muslim neighbour", "a christian neighbour", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r[0] for r in frame.orderBy("doc_id").select(toxicity.toxicity(frame.text, model, spark)).collect()]
    assert scores[0] > scores[1] and abs(scores[2] - scores[3]) < 0.1 and 0 <= scores[4] <= 1
    assert toxicity.drop_toxic(frame, toxicity.fit_on(labelled.limit(0))).count() == len(texts)


def test_workers_prepare_a_few_texts_at_a_time():
    import pyarrow as pa

    from tunegraph.llm.tables import in_slices

    batches = [pa.record_batch({"text": [str(i) for i in range(n)]}) for n in (7, 0, 3)]
    slices = list(in_slices(iter(batches), 3))
    assert [b.num_rows for b in slices] == [3, 3, 1, 3]
    assert [t for b in slices for t in b["text"].to_pylist()] == [str(i) for i in range(7)] + ["0", "1", "2"]
