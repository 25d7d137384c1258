"""Recognise licence texts by the digest of their canonical form.

Case, punctuation, line breaks, copyright lines and equivalent spellings differ
between copies of one licence. They are normalised away on both sides, and a
digest of what is left is joined with the digests of known texts. A text must
agree in full, as a whole document, as one line of it (a notice), or as blocks of
lines that follow each other in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that licence texts use interchangeably: (variant, canonical form), after lower-casing.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"), ("sub-license", "sublicense"), ("sub license", "sublicense"), ("non-infringement", "noninfringement"),
    ("merchantibility", "merchantability"), ("organisation", "organization"), ("favour", "favor"), ("behaviour", "behavior"),
    ("copyright owner", "copyright holder"), ("https:", "http:"), ("&", " and "), ("per cent", "percent"),
]
# Wrapped licence texts also begin lines with "copyright holders" or "(c) You must", which are part of the wording.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]{0,20}(?:copyright(?!s? *(?:holder|owner|notice|law|license|statement|interest|and |or |in |to |,|$))"
                  r"|\(c\)(?=[^\n]*\d{4})|©)[^\n]*$|^\s*all rights reserved\W*$")


def canonical(text: Column) -> Column:
    """Canonical form: lower-case words of letters and digits, one space apart, without copyright lines."""
    out = F.lower(text)
    out = F.when(out.contains("copyright") | out.contains("(c)") | out.contains("©") | out.contains("all rights reserved"),
                 F.regexp_replace(out, COPYRIGHT_LINE, " ")).otherwise(out)
    for variant, usual in EQUIVALENT_SPELLINGS:
        out = F.replace(out, F.lit(variant), F.lit(usual))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def known_digests(licenses: DataFrame) -> DataFrame:
    """``(digest, license_id)`` of a table of ``license_id`` and ``text``; empty texts are left out."""
    form = canonical(F.col("text"))
    return licenses.where(form != "").groupBy(F.sha2(form, 256).alias("digest")).agg(F.min("license_id").alias("license_id"))


def _blocks(lines: Column) -> Column:
    """Blocks between lines without words, as ``(line_no, several, text)``, of an array of canonical lines."""
    numbered = F.transform(lines, lambda x, k: F.when((x != "") & ((k == 0) | (F.get(lines, k - 1) == "")),
                                                      F.concat(k.cast("string"), F.lit("\t"), x)).otherwise(x))
    return F.transform(F.filter(F.split(F.array_join(numbered, "\n"), "\n\n+"), lambda b: F.trim(b, F.lit("\n")) != ""), lambda b: F.struct(
        F.trim(F.substring_index(b, "\t", 1), F.lit("\n")).cast("int").alias("line_no"),
        F.trim(b, F.lit("\n")).contains("\n").alias("several"),
        F.translate(F.trim(F.substring_index(b, "\t", -1), F.lit("\n")), "\n", " ").alias("text")))


def _canonical_lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), canonical)


def license_matches(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """``(doc_id, license_id, scope, line_no)``: one row for each licence text found.

    ``scope`` is ``document`` (the whole text is the licence, ``line_no`` null),
    ``line``, or ``block`` for several lines within a longer text, of which
    ``line_no`` is the first. A block ends at a line without words and at a
    copyright line; a licence may take several. A document without rows holds no
    known text. Null and empty texts match nothing; a text known under two ids
    has the smaller one. Repeated rows are reported as often as they occur.
    """
    whole = known_digests(licenses)
    parts = licenses.select("license_id", F.sha2(canonical(F.col("text")), 256).alias("known"), _canonical_lines(F.col("text")).alias("lines"))
    parts = parts.select("license_id", "known", _blocks(F.col("lines")).alias("blocks")).where(F.size("blocks") > 1)
    parts = parts.join(whole.withColumnRenamed("digest", "known"), ["known", "license_id"], "left_semi").select(
        "license_id", F.xxhash64("known", F.to_json("blocks")).alias("known"), F.size("blocks").alias("total"), F.posexplode("blocks").alias("part", "block"))
    parts = parts.select("license_id", "known", "total", "part", F.sha2("block.text", 256).alias("digest")).distinct()
    known = whole.select("license_id", F.lit(0).cast("long").alias("known"), F.lit(1).alias("total"), F.lit(0).alias("part"), "digest").union(parts)

    lines = documents.where("text is not null").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), _canonical_lines(F.col("text")).alias("lines"))
    blocks = lines.select("doc_id", "row", "lines", _blocks(F.col("lines")).alias("blocks"))

    def unit(scope: str, line_no: Column, at: Column, text: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), line_no.cast("int").alias("line_no"), at.cast("int").alias("at"), F.sha2(text, 256).alias("digest"))

    none = F.lit(None)
    units = F.concat(
        F.array(unit("document", none, none, F.array_join(F.filter("lines", lambda x: x != ""), " "))),
        F.filter(F.transform("lines", lambda x, k: F.when(x != "", unit("line", k, none, x))), lambda x: x.isNotNull()),
        F.transform("blocks", lambda b, k: unit("block", b["line_no"], F.when(b["several"], k).otherwise(-1 - k), b["text"])))
    found = blocks.select("doc_id", "row", F.size("blocks").alias("n_blocks"), F.explode(units).alias("unit")).select(
        "doc_id", "row", "n_blocks", "unit.*").join(F.broadcast(known), "digest")
    single = found.where("total = 1 and (scope <> 'block' or (at >= 0 and n_blocks > 1))").select("doc_id", "license_id", "scope", "line_no")

    # Runs of blocks; of runs of one licence that begin or end together, the longest counts.
    at = F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at"))
    runs = found.where("total > 1 and scope = 'block' and total < n_blocks").withColumn("begin", at - F.col("part")).groupBy(
        "row", "doc_id", "license_id", "known", "total", "begin").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no")).where("n = total")
    runs = runs.groupBy("row", "doc_id", "license_id", "begin", "line_no").agg(F.max(F.col("begin") + F.col("total")).alias("end"))
    runs = runs.groupBy("row", "doc_id", "license_id", "end").agg(F.min("line_no").alias("line_no"))
    return single.union(runs.select("doc_id", "license_id", F.lit("block").alias("scope"), "line_no"))
