"""The manifest against a plain Python version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelcast.llm.manifest import build_manifest, prove_rows, row_digest

from test_odd_tables import CLASHING, COLUMNS, odd_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    doc_id, _, lang, source, n_chars = row
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest(*fields)


def grown(digests):
    """Root of a tree, and for each leaf the digests before and after its path."""
    paths, level = [[] for _ in digests], [(d, [k]) for k, d in enumerate(digests)]
    while len(level) > 1:
        above = []
        for run in (level[k: k + 3] for k in range(0, len(level), 3)):
            for k, (_, leaves) in enumerate(run):
                for at in leaves:
                    paths[at].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((digest(*(d for d, _ in run)), [at for _, leaves in run for at in leaves]))
        level = above
    return level[0][0], paths


def plain_proofs(rows, claim):
    order = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))) for s in order]
    trees = [grown([leaf(r, r[1]) for r in group]) for group in groups]
    root, tops = grown([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            folded = leaf(row, claim(row[1]))
            for before, after in path + top:
                folded = digest(before, folded, after)
            out.append((row[0], leaf(row, row[1]), subroot, root, "".join(b + a for b, a in path + top), folded))
    return sorted(out, key=repr)


def proofs(table, **changed):
    wide = table.select("*", *(F.lit(k).alias(name) for k, name in enumerate([*CLASHING, "tree", "at", "leaf", "last"])))
    return sorted((tuple(r) for r in prove_rows(build_manifest(wide, row_digest(**changed))).collect()), key=repr)


@pytest.mark.parametrize("sizes", [[1], [3], [4, 1], [28, 9, 10, 1], [2] * 29, [250, 82, 81]])
def test_equals_plain_version(spark, sizes):
    rows = [(100 * s + k, f"line {k}\nend" if k % 2 else f"line {k}", "en", f"s{s}", k) for s, n in enumerate(sizes) for k in range(n)]
    got = proofs(spark.createDataFrame(rows, COLUMNS), text=F.replace("text", F.lit("\n"), F.lit("")))
    assert got == plain_proofs(rows, lambda text: text.replace("\n", ""))
    texts = {r[0]: r[1] for r in rows}
    for doc_id, _, _, root, _, folded in got:
        assert (root == folded) == ("\n" not in texts[doc_id])


def test_odd_rows_and_empty_table(spark):
    rows = odd_rows()
    table = spark.createDataFrame(rows, COLUMNS)
    got = proofs(table)
    assert got == plain_proofs(rows, lambda text: text)
    assert all(row[3] == row[5] for row in got)
    assert proofs(table.limit(0)) == []
