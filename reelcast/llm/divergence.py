"""Audit how the word use of each source differs from its language and from the other sources.

A term's share in a source depends only on two small numbers, how often the
source and how often the whole language has it. So terms are grouped into cells
by those counts, the difference is worked out once per cell, and the cells are
ranked with the number of terms in them. Only cells that reach the list are
expanded into their terms again. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.session import cut_lineage

# Runs of letters and non-ASCII characters, in UTF-8 with A-Z in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Distinct terms that a task counts before it hands the counts on.
COUNTED = 1 << 18
COUNTS = "lang string, source string, term string, n long, documents long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and one row without a term per group."""
    def counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), uses in used.items():
            terms = [None, *uses]
            columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *uses.values()],
                       [0, *map(held[lang, source].__getitem__, uses)]]
            kinds = [pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*(a.cast(pa.string()) for a in arrays[:3]), *arrays[3:]],
                                             ["lang", "source", "term", "n", "documents"])
        used.clear()
        held.clear()

    used, held, size = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(c.cast(pa.binary()) for c in batch.columns)):
            key, terms = (lang.as_py(), source.as_py()), TERM.findall(text.as_py().lower())
            size -= len(used[key])
            used[key].update(terms)
            held[key].update(set(terms))
            size += len(used[key]) + 1
            if size > COUNTED:
                yield from counts()
                size = 0
    yield from counts()


def term_counts(documents: DataFrame, least_documents: int = 30) -> DataFrame:
    """``(lang, source, term, n, lang_n)``: occurrences of each term in the source and in the language.

    A language keeps the terms that at least ``least_documents`` of its documents
    hold. Every group of language and source also has one row without a term.
    """
    blank = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    # tasks have counted already, so one exchange serves both the sums by source and those by language
    counted = documents.select(*blank).mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
    by_lang = Window.partitionBy("lang", "term")
    return (counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .select("lang", "source", "term", "n", F.sum("n").over(by_lang).alias("lang_n"),
                    F.sum("documents").over(by_lang).alias("documents"))
            .where(F.col("term").isNull() | (F.col("documents") >= least_documents)).drop("documents"))


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in parts of a thousand million, at least 1."""
    return F.expr(f"1 + (1000000000 * (cast({n} as decimal(20)) + 5)) div (cast({total} as decimal(20)) + 5 * cast({terms} as decimal(18)))")


def _totals(counts: DataFrame) -> DataFrame:
    """Per group: occurrences of kept terms there (``total``), its own distinct terms, and both for its language."""
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("term").alias("own_terms"))
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    return cut_lineage(groups.join(langs, "lang"))


def overused_terms(counts: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms per source whose share is furthest above that in the language."""
    group = ["lang", "source"]
    cells = (counts.where("n > 0").groupBy(*group, "n", "lang_n").agg(F.count(F.lit(1)).alias("held")).join(totals, group)
             .withColumn("value", share("n", "total", "terms") - share("lang_n", "lang_total", "terms")).where("value > 0"))
    cells = cut_lineage(cells.select(*group, "n", "lang_n", "held", "value"))
    order = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = (cells.groupBy(*group, "value").agg(F.sum("held").alias("held"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
              .withColumn("above", F.sum("held").over(order) - F.col("held")).where(F.col("above") < most))
    chosen = cells.join(values.select(*group, "value", "above"), [*group, "value"]).drop("held")
    number = F.row_number().over(Window.partitionBy(*group, "value").orderBy("term"))
    return (counts.join(chosen, [*group, "n", "lang_n"]).withColumn("number", number).where(F.col("number") <= most)
            .withColumn("rank", (F.col("above") + F.col("number")).cast("int")).where(F.col("rank") <= most)
            .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def source_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per source, its distance from every other source of the language: the sum over all kept terms.

    Terms that both sources hold are counted by cells of their two counts. The
    others follow by difference: each source's own terms are first taken as
    missing in the other one, and every shared cell puts that right.
    """
    sides = [totals.select("lang", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "total", "own_terms")), *more)
             for side, more in (("a", ["terms"]), ("b", []))]
    pairs = sides[0].join(sides[1], "lang").where("source_a < source_b")
    held = [counts.where("n > 0").select("lang", "term", F.col("source").alias(f"source_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab"]
    key = ["lang", "source_a", "source_b"]
    shared = (held[0].join(held[1], ["lang", "term"]).where("source_a < source_b")
              .groupBy(*key, "n_a", "n_b").agg(F.count(F.lit(1)).alias("held"))
              .select(*key, F.inline(F.expr(
                  "array(struct(n_a, n_b, held), struct(n_a, 0L as n_b, -held as held),"
                  " struct(0L as n_a, n_b, -held as held), struct(0L as n_a, 0L as n_b, held))"))))
    zero = F.lit(0).cast("long")
    own = [held[k].groupBy("lang", f"source_{s}", f"n_{s}").agg(F.count(F.lit(1)).alias("held")).join(pairs, ["lang", f"source_{s}"])
           .select(*key, *(F.col("n_a") if s == "a" else zero.alias("n_a"), F.col("n_b") if s == "b" else zero.alias("n_b")), "held")
           for k, s in enumerate("ab")]
    neither = pairs.select(*key, zero.alias("n_a"), zero.alias("n_b"), (F.col("terms") - F.col("own_terms_a") - F.col("own_terms_b")).alias("held"))
    cells = shared.unionByName(own[0]).unionByName(own[1]).unionByName(neither).groupBy(*key, "n_a", "n_b").agg(F.sum("held").alias("held"))
    value = F.abs(share("n_a", "total_a", "terms") - share("n_b", "total_b", "terms")) * F.col("held")
    distances = cut_lineage(cells.join(pairs, key).groupBy(*key).agg(
        F.sum(F.when(F.col("terms") > 0, value).otherwise(0)).alias("value")))
    both = distances.select("lang", F.inline(F.expr(
        "array(struct(source_a as source, source_b as item), struct(source_b as source, source_a as item))")), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return both.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Rows of part ``pair`` rank the language's other sources, the most different
    first; rows of part ``term`` list the terms that the source uses most above
    the language's average. Equal values are ranked by the item's bytes. Null
    languages, sources and texts count as empty text, repeated rows each time. A
    source without terms, or a language without any that enough documents hold,
    has distances all the same, but no terms. An empty table gives no rows; other
    columns are ignored.
    """
    counts = cut_lineage(term_counts(documents, least_documents))
    totals = _totals(counts)
    return source_distances(counts, totals).unionByName(overused_terms(counts, totals, most_terms))
