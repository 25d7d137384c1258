"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits written for letters become plain letters, everything else that is not a
letter becomes a space. One automaton then finds all terms in one pass. A term
is a whole word or the beginning of one; exception phrases carry the opposite
weight of the terms they contain, so that a harmless phrase adds nothing. The
summed weight is normalised by the length of the text and turned into a
probability.

The lexicon, its exceptions and the probability curve are learned from labelled
documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.session import cut_lineage

# Letters of Cyrillic and Greek that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "ɡ": "g", "ι": "i", "ο": "o", "α": "a", "ρ": "p",
    "ν": "v", "υ": "u", "κ": "k", "τ": "t", "ε": "e", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "@": "a", "$": "s", "!": "i",
}
LEAST_LETTERS, MOST_LETTERS = 4, 12
PART = 1 << 19


def folding_table() -> np.ndarray:
    """What each character of the basic plane becomes."""
    table = np.full(65536, ord(" "), dtype=np.uint32)
    for code in range(65536):
        letter = chr(code)
        if letter.isalpha():
            low = letter.lower()
            table[code] = ord(LOOK_ALIKES.get(low, low if len(low) == 1 else letter))
        elif 0xFF10 <= code <= 0xFF19:  # full-width digits
            table[code] = ord(LOOK_ALIKES.get(chr(code - 0xFEE0), " "))
        elif letter in LOOK_ALIKES:
            table[code] = ord(LOOK_ALIKES[letter])
        elif 0x300 <= code < 0x370 or 0x200B <= code <= 0x200D:
            table[code] = 0  # combining marks and zero-width characters vanish
    full_width = np.r_[0xFF21:0xFF3B, 0xFF41:0xFF5B]
    table[full_width] = (full_width - 0xFF21) % 32 + ord("a")
    return table


def fold(texts: list[str | None], table: np.ndarray) -> list[str]:
    """Folded texts, each with a space before and after; null is empty."""
    # the separator lies outside the basic plane and stays as it is
    joined = "\U0010FFFF".join((x or "").replace("\U0010FFFF", " ") for x in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    out = np.where(codes < 65536, table[np.minimum(codes, 65535)], codes)
    return [f" {x} " for x in out[out != 0].tobytes().decode("utf-32-le").split("\U0010FFFF")]


@dataclass
class Lexicon:
    """Term and exception weights, and the curve from normalised weight to probability."""

    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    level: float = -3.0

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        out = ahocorasick.Automaton()
        for phrase, weight in self.weights.items():
            # an exception ends with the term that it excepts, or begins with it
            own = [term for term, other in self.weights.items() if weight < 0 and other == -weight]
            within = next((term for term in own if phrase.startswith(term)), phrase)
            further = 0 if any(map(phrase.endswith, own)) else len(phrase) - len(within)
            out.add_word(phrase, (weight, further))
        out.make_automaton()
        return out


def _total(matches: Iterator[tuple[int, tuple[float, int]]]) -> float:
    """Sum of term weights, each occurrence of a term excepted at most once."""
    total, excepted = 0.0, set()
    for end, (weight, further) in matches:
        if weight < 0:
            if end - further in excepted:
                continue
            excepted.add(end - further)
        total += weight
    return max(0.0, total)


def weigh(folded: list[str], automaton: ahocorasick.Automaton | None) -> np.ndarray:
    """Summed term weight of each text over the logarithm of its length in words."""
    if automaton is None:
        return np.zeros(len(folded))
    return np.array([_total(automaton.iter(x)) / np.log2(4 + x.count(" ")) for x in folded])


def _terms(text: str) -> set[str]:
    """Beginnings of words, and whole words closed by a space."""
    out = set()
    for word in set(text.split()):
        out.update(f" {word[:n]}" for n in range(LEAST_LETTERS, min(len(word), MOST_LETTERS) + 1))
        out.add(f" {word} ")
    return out


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive texts of about ``PART`` characters or bytes together, which bounds what is held at once."""
    ends, first = np.cumsum(sizes), 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PART, side="right")))
        yield slice(first, last)
        first = last


def _count_terms(table: np.ndarray):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in _parts(frame["text"].str.len().to_numpy()):
                part = frame.iloc[some]
                found = {0: Counter(), 1: Counter()}
                for text, toxic in zip(fold(part["text"].tolist(), table), part["toxic"]):
                    found[int(toxic)].update(_terms(text))
                terms = list(found[0].keys() | found[1].keys())
                yield pd.DataFrame({"term": terms, "toxic": [found[1][t] for t in terms], "clean": [found[0][t] for t in terms]})

    return count


def _around(table: np.ndarray, lexicon: Lexicon):
    """Each matched term with the word before or after it."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in lexicon.weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for frame in frames:
            rows = []
            for text, toxic in zip(fold(frame["text"].tolist(), table), frame["toxic"]):
                for end, term in automaton.iter(text):
                    start = end - len(term) + 1
                    before = text[:start].rstrip()[-40:].rpartition(" ")[2]
                    word, _, after = text[start + 1:][:80].partition(" ")
                    rows.append((f" {before} {term[1:]}", term, int(toxic)))
                    rows.append((f" {word} {after.split(' ')[0]} ", term, int(toxic)))
            yield pd.DataFrame(rows, columns=["phrase", "term", "toxic"])

    return find


def learn_lexicon(labelled: DataFrame, most_rows: int = 12_000, least_toxic: int = 5, least_weight: float = 2.0) -> Lexicon:
    """Learn a lexicon from rows of ``text`` and ``toxic`` (0 or 1).

    ``most_rows`` bounds the sample: up to half of it toxic and half clean rows,
    chosen by a hash of the text. A term must occur in ``least_toxic`` toxic
    texts, with log odds of at least ``least_weight`` that chance does not explain,
    and next to varied words; of terms that begin alike the most telling one is
    kept, and the longest of those that occur equally often. A phrase that occurs with a
    term in clean texts as often as ``least_toxic``, and rarely in toxic ones,
    becomes an exception. Rows with a null text or label are left out; without
    toxic rows the lexicon is empty and every score low.
    """
    table = folding_table()
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    halves = [rows.where(F.col("toxic") == k).orderBy(F.xxhash64("text"), "text").limit(most_rows // 2) for k in (0, 1)]
    return _fit(halves[0].union(halves[1]), table, least_toxic, least_weight)


def _fit(sample: DataFrame, table: np.ndarray, least_toxic: int, least_weight: float) -> Lexicon:
    sample = cut_lineage(sample.repartition(8))
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.mapInPandas(_count_terms(table), "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    tested = cut_lineage(counts.where(F.col("toxic") >= least_toxic).withColumn("weight", weight))
    # log-likelihood ratio against one rate for both classes, high enough for so many terms tested
    expected = (F.col("toxic") + F.col("clean")) / max(toxic + clean, 1)
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (expected * max(toxic, 1)))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (expected * max(clean, 1)))).otherwise(0))
    found = {r.term: r for r in tested.where(F.col("weight") >= least_weight).where(
        ratio >= 2 * np.log(max(tested.count(), 1))).collect()}
    closed = set(found)  # without beginnings that some longer term replaces
    for term, row in found.items():
        closed -= {term[:n] for n in range(LEAST_LETTERS + 1, len(term)) if term[:n] in found and found[term[:n]].toxic == row.toxic}
    kept: dict[str, float] = {}
    for term in sorted(closed, key=lambda t: (-found[t].weight, t)):
        if not any(term.startswith(other) or other.startswith(term) for other in kept):
            kept[term] = float(found[term].weight)
    lexicon = Lexicon(kept)
    if kept:
        phrases = cut_lineage(sample.mapInPandas(_around(table, lexicon), "phrase string, term string, toxic int")
                              .groupBy("phrase", "term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")))
        varied = phrases.where("toxic > 0").groupBy("term").agg(F.count(F.lit(1)).alias("phrases"), F.sum("toxic").alias("uses"))
        sure = {r.term for r in varied.where("2 * phrases >= uses").collect()}  # else it comes with copies of a few texts
        harmless = phrases.where((F.col("n") - F.col("toxic") >= least_toxic) & (10 * F.col("toxic") <= F.col("n"))).collect()
        lexicon.weights = {t: w for t, w in kept.items() if t in sure}
        lexicon.weights |= {r.phrase: -kept[r.term] for r in harmless if r.term in sure and r.phrase not in kept}
    values = sample.mapInPandas(_values(table, lexicon), "value double, toxic int").toPandas()  # at most most_rows rows
    if lexicon.weights and toxic and clean:
        lexicon.slope, lexicon.level = _curve(values["value"].to_numpy(), values["toxic"].to_numpy())
    return lexicon


def _values(table: np.ndarray, lexicon: Lexicon):
    def value(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for frame in frames:
            yield pd.DataFrame({"value": weigh(fold(frame["text"].tolist(), table), automaton), "toxic": frame["toxic"]})

    return value


def _curve(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve, both classes weighing alike (Newton's method, lightly damped)."""
    x, share = np.c_[values, np.ones(len(values))], np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    at, ridge = np.zeros(2), np.diag([1e-3, 1e-6]) * len(values)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (share * (toxic - p)) - ridge @ at)
        at += step
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score)`` for every row, the score from 0 to 1, over whole texts.

    A null or empty text scores as one without any term. Only ``text`` is read
    for the score; further columns are ignored.
    """
    table = folding_table()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for some in _parts(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)):
                part = batch.slice(some.start, some.stop - some.start)
                x = lexicon.slope * weigh(fold(part.column(1).to_pylist(), table), automaton) + lexicon.level
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {documents.select('doc_id').dtypes[0][1]}, score double")
