"""The source audit against a plain Python version."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelcast.llm.divergence import source_divergence

from test_odd_tables import CLASHING, COLUMNS, odd_rows

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows, least, most):
    used, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        used[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= least]
        sources = {s: used[key] for key in list(used) if key[0] == lang for s in [key[1]]}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share = {s: shares(c) for s, c in sources.items()}
        average = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((average[t] - share[s][t], t.encode()) for t in kept if sources[s][t] and share[s][t] > average[t])
            for part, ranked in (("pair", pairs), ("term", terms[:most])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, start=1)]
    return sorted(out)


def audit(rows, least, most):
    table = rows.select("*", *(F.lit(k).alias(name) for k, name in enumerate(CLASHING) if name not in rows.columns))
    return sorted(tuple(r) for r in source_divergence(table, least, most).collect())


def test_equals_plain_version_with_many_ties(spark):
    rng = np.random.default_rng(3)
    names = ["la", "Ba", "ü", "o", "Ää", "zz", "qu", "x1y"]
    rows = [(k, " ".join(rng.choice(names, rng.integers(0, 9))), ["en", "de"][k % 2], f"s{int(rng.integers(0, 5)) * (k % 3)}", 0) for k in range(400)]
    rows += [(500, "once only", "fr", "a", 0), (501, None, "fr", "b", 0)]
    for least, most in ((30, 3), (1, 50), (10_000, 5)):
        assert audit(spark.createDataFrame(rows, COLUMNS), least, most) == plain_audit([(r[2], r[3], r[1]) for r in rows], least, most)


def test_odd_rows_and_empty_table(spark):
    rows = odd_rows()
    table = spark.createDataFrame(rows, COLUMNS)
    assert audit(table, 1, 50) == plain_audit([(r[2], r[3], r[1]) for r in rows], 1, 50)
    assert audit(table.limit(0), 1, 50) == []
