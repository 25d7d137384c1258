"""Operators against plain Python on small random tables; all texts are made up for the tests."""

import re

import numpy as np
import pyarrow as pa
import pytest

from reelcast.llm.decontaminate import benchmark_hits
from reelcast.llm.lines import may_link, repeated_lines, sketches
from reelcast.llm.near_documents import near_documents


def components(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_near_documents_lose_no_link(spark, seed):
    """Copies with one to four changed words fall on both sides of the threshold."""
    rng = np.random.default_rng(seed)
    texts = []
    for family in range(12):
        base = [f"{family % 9}x{w}" for w in rng.integers(0, 40, rng.integers(20, 120))]
        for _ in range(8):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = f"n{rng.integers(0, 30)}"
            texts.append(" ".join(copy[rng.integers(0, 6):]))
    texts += ["", None, "One two", "one TWO", "one two three four five"]
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = near_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert links and {r.doc_id: r.component_id for r in found} == components(sets, links)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_benchmark_hits_match_a_word_by_word_search(spark):
    """Few different words, so that windows overlap, repeat and end at text borders."""
    rng = np.random.default_rng(5)

    def text(most):
        return "".join(rng.choice(["a", "B", "c7"]) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.integers(0, most)))

    docs = {i: text(60) for i in range(40)}
    items = {i: text(18) for i in range(8)} | {8: docs[3], 9: docs[4][5:], 10: "", 11: "é a"}
    docs |= {40: docs[3] + "é a é", 41: "...", 42: items[8]}
    split = {k: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()) for k, t in docs.items()}
    windows = {}
    for i, t in items.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
        n = min(13, len(words))
        windows[i] = {tuple(words[k: k + n]) for k in range(len(words) - n + 1)} if n else set()
    expected = {}
    for d, words in split.items():
        hit, held = set(), set()
        for i, own in windows.items():
            for w in own:
                for at in range(len(words) - len(w) + 1):
                    if tuple(words[at: at + len(w)]) == w:
                        hit.update(range(at, at + len(w)))
                        held.add(i)
        expected[d] = (len(words), len(hit), sorted(held))
    found = benchmark_hits(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                           spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect()} == expected


def test_variants_of_a_line_join_it_however_many_there_are(spark):
    """Each variant is near the original, and most are not near each other."""
    rng = np.random.default_rng(3)

    def letters(n):
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz     "), n)).replace(" ", "_")

    original = letters(160)
    lines = [original] + [original[:at] + letters(7) + original[at + 7:] for at in rng.integers(0, 153, 300)]
    lines += [letters(160) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r.doc_id for r in repeated_lines(docs).collect() if r.kept}
    assert kept == {0, *range(301, 321)}


def test_sketches_rule_out_no_similar_lines():
    """Random lines with changed stretches, on both sides of the threshold; few letters make shingles repeat."""
    rng = np.random.default_rng(4)
    lines = []
    for size in rng.integers(1, 250, 60):
        line = "".join(rng.choice(list("abc "), size))
        for _ in range(4):
            at, n = rng.integers(0, size), rng.integers(0, 12)
            lines.append(line[:at] + "".join(rng.choice(list("abcdefgh"), n)) + line[at + n:])
    sets = [{line[k: k + 5] for k in range(max(len(line) - 4, 1))} for line in lines]
    (first, sizes, bits), = sketches(pa.array(lines))
    assert first == 0 and sizes.tolist() == [max(len(line) - 4, 1) for line in lines]
    assert all((next(sketches(pa.array([line])))[2] == own).all() for line, own in zip(lines, bits))  # whatever lines come with it
    words = np.ascontiguousarray(bits).view(np.uint64)
    possible = may_link(words[:, None], words, sizes[:, None] + sizes, 70)
    similar = np.array([[100 * len(x & y) >= 70 * len(x | y) for y in sets] for x in sets])
    assert possible[similar].all() and similar.sum() > len(lines) and possible.mean() < 0.2
