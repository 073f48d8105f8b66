"""Phrase mining and Merkle proofs against brute force, and main texts of pages. All rows are made up for the tests."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tunegraph.llm import main_text, merkle


def all_phrases(rows, least, top):
    """Every phrase counted by brute force, under the rules of ``mine_phrases``."""
    found = []
    for lang in {r[0] if r[0] is not None else "und" for r in rows}:
        counts, n = Counter(), 0
        for text in (t or "" for own, t in rows if (own if own is not None else "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        often = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inner = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= often[p[i : i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, _, left, right = min(
                    (1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, n, -s)
                  for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(level):
    """Root and proofs of one tree, level by level."""
    places, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for proof, place in zip(proofs, places, strict=True):
            proof.append((place % 2, level[place ^ 1] if place ^ 1 < len(level) else ""))
        places = [p // 2 for p in places]
        level = [digest("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0], proofs


def fold(node, proof):
    for right, sibling in proof:
        node = digest(sibling + node if right else node + sibling)
    return node


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_trees_built_level_by_level(spark, levels):
    rows = [(i, lang, f"text {i}" if i % 5 else None) for lang, n in [(None, 1), ("", 3), ("de", 17), ("en", 8), ("é", 1)] for i in range(n)]
    rows += [(3, "en", "text 3"), (None, "en", "no id"), (3, "en", "other")]  # a repeated row and repeated ids
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, lang string, text string, tree string, place int")
    found = merkle.build_manifest(
        frame, merkle.digest_of(frame.doc_id, frame.text), frame.lang, frame.doc_id, [frame.doc_id, frame.tree], levels).collect()

    def leaf(row):
        texts = [None if v is None else str(v) for v in (row[0], row[2])]
        return digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))

    groups = []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, x or "")):
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        groups.append((own, *tree([leaf(r) for r in own])))
    root, above = tree([g[1] for g in groups])
    expected = [(r[0], leaf(r), subroot, root, digest("".join(s for _, s in [*p, *up])))
                for (own, subroot, proofs), up in zip(groups, above, strict=True) for r, p in zip(own, proofs, strict=True)]
    assert sorted(((r.row.doc_id, r.leaf.hex(), r.subroot.hex(), r.root.hex(), sha256("".join(
        s.hex() for s in merkle.siblings(r.proof)).encode()).hexdigest()) for r in found), key=str) == sorted(expected, key=str)
    assert all(merkle.fold(r.leaf, r.proof) == r.root != merkle.fold(bytes(32), r.proof) for r in found)


def test_changed_lengths_are_exposed(spark, scratch):
    rows = [(i, f"t{i}", "en" if i % 3 else None, "s", None if i % 10 == 0 else i) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    found = merkle.verify_documents(spark, scratch).collect()
    changed = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[4] is not None}
    assert {r.doc_id for r in found if not r.verified} == changed and len(found) == 60 and changed


def test_an_empty_table_has_no_proofs(spark):
    none = spark.createDataFrame([], "doc_id long, lang string")
    assert merkle.build_manifest(none, merkle.digest_of(none.doc_id), none.lang, none.doc_id, [none.doc_id]).count() == 0


LONG = "It was the first of the days that they had in the house by the sea, and it was not to be the last of them. "
PAGES = {
    # Parts that aren't the article, told by their elements, roles or class names.
    f"""<!doctype html><title>No</title><body class="has-sidebar"><div role="dialog">We use cookies. {LONG}</div>
    <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><main><header><h1>A &amp; B</h1></header>
    <p>{LONG}<p>Two&nbsp;<b>words</b><br>more<script>if (a < b) "</p>"</script><form><label>Mail</label></form>
    <aside>See also</aside><div class="userComments"><p>{LONG}</p></div></main><footer>&copy; me</footer>""":
        ["A & B", LONG.strip(), "Two words more"],
    # Without any hint, text decides: short blocks go with their neighbours.
    f"""<div><a href="a">One</a> <a href="b">Two</a></div><div><h2>Heading</h2><div>{LONG * 2}</div><div>Short.</div>
    <div>{LONG}</div></div><div><a href="c">{LONG}</a></div><div>All rights</div>""":
        ["Heading", (LONG * 2).strip(), "Short.", LONG.strip()],
    "<form><article><p>In one large form<p title='>'>x &lt;b&gt;</article></form>": ["In one large form", "x <b>"],
    "<article><p>cut <a href='http": ["cut"],
    "<article></article>": [], "": [], None: [], "<!-- only <p>a comment": [],
}


def test_main_texts_of_pages(spark):
    frame = spark.createDataFrame([(p, "mine") for p in PAGES] * 2, "html string, text string")
    found = frame.select("html", main_text.main_text(frame.html).alias("found")).collect()
    assert len(found) == 2 * len(PAGES)
    for row in found:
        assert row.found == "\n".join(PAGES[row.html])
