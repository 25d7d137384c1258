"""Cached metadata documents: typed dimensions, validation and quality reports.

Documents are validated row by row with native expressions: every rule is a
``when`` that yields its message or null, and ``array_compact`` keeps the
messages that fired, in rule order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions import jsondoc as J

MOVIE_NUMERIC = ["year", "runtime", "vote_average", "vote_count", "popularity", "revenue", "budget"]
# Gender values accepted without a warning (exact case).
KNOWN_GENDERS = ["M", "F", "Male", "Female", "Other", "Non-binary"]
USER_OPTIONAL = ["age", "gender", "occupation", "zip_code"]
MOVIE_OPTIONAL = ["genres", "year", "rating", "director", "runtime"]


def movie_dimension(movie_docs: DataFrame) -> DataFrame:
    """One typed row per movie document that is a JSON object.

    movie_id is the cache key. Numbers that are neither JSON numbers nor
    numeric text become 0; genres become a list (see ``genre_list``).
    """
    v = J.parse_object(F.col("doc"))
    docs = movie_docs.select("movie_id", v.alias("v")).where(F.col("v").isNotNull())
    cols = [
        F.col("movie_id"),
        J.string_or_null(J.field(F.col("v"), "title")).alias("title"),
        J.genre_list(J.field(F.col("v"), "genres")).alias("genres"),
    ]
    cols += [F.coalesce(J.as_number(J.field(F.col("v"), name)), F.lit(0.0)).alias(name)
             for name in MOVIE_NUMERIC]
    return docs.select(*cols)


def user_dimension(user_docs: DataFrame) -> DataFrame:
    v = J.parse_object(F.col("doc"))
    docs = user_docs.select(
        F.regexp_replace("doc_key", "^user_", "").alias("user_id"), v.alias("v")
    ).where(F.col("v").isNotNull())
    age = J.as_number(J.field(F.col("v"), "age"))
    return docs.select(
        "user_id",
        age.cast("int").alias("age"),
        J.string_or_null(J.field(F.col("v"), "gender")).alias("gender"),
        J.string_or_null(J.field(F.col("v"), "occupation")).alias("occupation"),
        J.string_or_null(J.field(F.col("v"), "zip_code")).alias("zip_code"),
    )


def _messages(*rules):
    return F.array_compact(F.array(*rules))


def validate_user_docs(user_docs: DataFrame, *keep: str) -> DataFrame:
    """One quality record per user document: errors and warnings by rule, and the columns ``keep``."""
    entity_id = F.regexp_replace("doc_key", "^user_", "")
    base = user_docs.select(entity_id.alias("entity_id"), J.parse_object(F.col("doc")).alias("v"), *keep)
    v = F.col("v")
    uid = J.field(v, "id")
    age = J.field(v, "age")
    age_num = J.as_number(age)
    age_given = ~J.is_absent_or_null(age)
    gender = J.field(v, "gender")
    gender_text = J.as_text(gender)
    zip_text = J.as_text(J.field(v, "zip_code"))
    uid_text = J.as_text(uid)
    errors = _messages(
        F.when(J.is_absent_or_null(uid) | (J.is_string(uid) & (uid_text == "")), F.lit("missing id")),
        F.when(age_given & (age_num.isNull() | (age_num < 0)), F.lit("invalid age")),
        F.when(~J.is_absent_or_null(uid) & (uid_text != F.col("entity_id")), F.lit("id mismatch")),
    )
    warnings = _messages(
        *[F.when(J.is_absent_or_null(J.field(v, f)), F.lit(f"missing {f}")) for f in USER_OPTIONAL],
        F.when(age_given & age_num.isNotNull() & ((age_num < 13) | (age_num > 120)), F.lit("unusual age")),
        F.when(~J.is_absent_or_null(gender) & (gender_text != "") & ~gender_text.isin(*KNOWN_GENDERS),
               F.lit("unusual gender")),
        F.when(zip_text.isNotNull() & ~F.length(zip_text).isin(5, 10), F.lit("unusual zip")),
    )
    no_doc = v.isNull()
    empty = F.array().cast("array<string>")
    return base.select(
        F.lit("user").alias("entity_type"), "entity_id",
        F.when(no_doc, F.array(F.lit("no document"))).otherwise(errors).alias("errors"),
        F.when(no_doc, empty).otherwise(warnings).alias("warnings"), *keep,
    ).select("entity_type", "entity_id", (F.size("errors") == 0).alias("is_valid"),
             "errors", "warnings", *keep)


def validate_movie_docs(movie_docs: DataFrame, future_years: int = 2) -> DataFrame:
    """One quality record per movie document.

    Errors: no document; missing id / title (absent, null or empty); invalid
    year (< 1888 or non-numeric), rating (outside 0..10 or non-numeric),
    runtime (< 1 or non-numeric), genres (neither list nor text); id mismatch.
    Warnings: missing optional fields; future year (beyond the fetch year +
    ``future_years``); short (< 30) or long (> 600) runtime; empty genre list.
    """
    base = movie_docs.select(F.col("movie_id").alias("entity_id"), "fetched_at",
                             J.parse_object(F.col("doc")).alias("v"))
    v = F.col("v")

    def required(name):
        x = J.field(v, name)
        return F.when(J.is_absent_or_null(x) | (J.is_string(x) & (J.as_text(x) == "")),
                      F.lit(f"missing {name}"))

    def numeric(name):
        x = J.field(v, name)
        return ~J.is_absent_or_null(x), J.as_number(x)

    year_given, year = numeric("year")
    rating_given, rating = numeric("rating")
    runtime_given, runtime = numeric("runtime")
    year_i, runtime_i = F.floor(year), F.floor(runtime)
    genres = J.field(v, "genres")
    uid = J.field(v, "id")
    errors = _messages(
        required("id"), required("title"),
        F.when(year_given & (year.isNull() | (year_i < 1888)), F.lit("invalid year")),
        F.when(rating_given & (rating.isNull() | (rating < 0) | (rating > 10)), F.lit("invalid rating")),
        F.when(runtime_given & (runtime.isNull() | (runtime_i < 1)), F.lit("invalid runtime")),
        F.when(~J.is_absent_or_null(genres) & ~J.is_array(genres) & ~J.is_string(genres),
               F.lit("invalid genres")),
        F.when(~J.is_absent_or_null(uid) & (J.as_text(uid) != F.col("entity_id")), F.lit("id mismatch")),
    )
    warnings = _messages(
        *[F.when(J.is_absent_or_null(J.field(v, f)), F.lit(f"missing {f}")) for f in MOVIE_OPTIONAL],
        F.when(year.isNotNull() & (year_i >= 1888)
               & (year_i > F.year("fetched_at") + future_years), F.lit("future year")),
        F.when(runtime.isNotNull() & (runtime_i >= 1) & (runtime_i < 30), F.lit("short runtime")),
        F.when(runtime.isNotNull() & (runtime_i > 600), F.lit("long runtime")),
        F.when(J.is_array(genres) & (F.size(F.try_variant_get(genres, "$", "array<variant>")) == 0),
               F.lit("empty genres")),
    )
    no_doc = v.isNull()
    empty = F.array().cast("array<string>")
    return base.select(
        F.lit("movie").alias("entity_type"), "entity_id",
        F.when(no_doc, F.array(F.lit("no document"))).otherwise(errors).alias("errors"),
        F.when(no_doc, empty).otherwise(warnings).alias("warnings"),
    ).select("entity_type", "entity_id", (F.size("errors") == 0).alias("is_valid"),
             "errors", "warnings")


def quality_summary(records: DataFrame) -> DataFrame:
    return (records.groupBy("entity_type")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if("is_valid").alias("valid"),
                 F.sum(F.size("errors")).cast("long").alias("errors"),
                 F.sum(F.size("warnings")).cast("long").alias("warnings"))
            .select("entity_type", "total", "valid",
                    (F.col("total") - F.col("valid")).alias("invalid"),
                    (F.col("valid") / F.col("total")).alias("validity_rate"),
                    "errors", "warnings"))


def common_issues(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Most frequent messages per severity (each occurrence counts), top n."""
    msgs = (records.select(F.explode("errors").alias("message"), F.lit("error").alias("severity"))
            .unionByName(records.select(F.explode("warnings").alias("message"),
                                        F.lit("warning").alias("severity"))))
    counts = msgs.groupBy("severity", "message").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("severity").orderBy(F.desc("n"), F.asc("message"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n)
            .select("severity", F.col("rank").cast("int"), "message", "n"))


def _whole_number(value: Column) -> Column:
    """A JSON number without its fraction, or text of digits, as BIGINT; else null."""
    text = J.as_text(value)
    return F.when(J.is_number(value), J.as_number(value).cast("long")).when(
        J.is_string(value) & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def strict_movie_checks(movie_docs: DataFrame, as_of: str) -> DataFrame:
    """``movie_docs`` with ``is_valid`` (what is there is right) and ``strict_valid`` (complete and plausible too).

    A valid document is a JSON object with an id equal to the cache key and a
    title, and without wrong year, rating, runtime or genres. The strict check
    also wants genres, year, rating, director and runtime, a year at most two
    after ``as_of``, a runtime of 30 to 600 minutes and genres in the list.
    """
    v = J.parse_object(F.col("doc"))
    fields = {name: J.field(v, name) for name in ("id", "title", "genres", "year", "rating", "director", "runtime")}
    given = {name: ~J.is_absent_or_null(value) for name, value in fields.items()}
    year, runtime, rating = _whole_number(fields["year"]), _whole_number(fields["runtime"]), J.as_number(fields["rating"])
    genres = fields["genres"]
    named = [given[name] & ~F.coalesce(J.is_string(fields[name]) & (J.as_text(fields[name]) == ""), F.lit(False)) for name in ("id", "title")]
    right = [v.isNotNull(), *named, J.as_text(fields["id"]) == F.col("movie_id"),
             ~given["year"] | (year >= 1888), ~given["rating"] | rating.between(0, 10), ~given["runtime"] | (runtime >= 1),
             ~given["genres"] | J.is_array(genres) | J.is_string(genres)]
    complete = [given[name] for name in ("genres", "year", "rating", "director", "runtime")]
    plausible = [year <= F.year(F.lit(as_of).cast("date")) + 2, runtime.between(30, 600),
                 ~J.is_array(genres) | (F.size(F.try_variant_get(genres, "$", "array<variant>")) > 0)]

    def all_of(rules: list[Column]) -> Column:
        return reduce(Column.__and__, [F.coalesce(rule, F.lit(False)) for rule in rules])

    checked = movie_docs.withColumn("is_valid", all_of(right))
    return checked.withColumn("strict_valid", F.col("is_valid") & all_of([*complete, *plausible]))


def sync_documents(cache: DataFrame, needed: DataFrame, source: DataFrame) -> DataFrame:
    """The whole cache after fetching what it lacks, with ``fetched`` true for new documents.

    ``cache`` and ``source`` hold ``(entity_type, cache_key, doc)``, ``needed`` the
    keys in use. Cached documents stay as they are; keys unknown to the source are left out.
    """
    key = ["entity_type", "cache_key"]
    missing = needed.select(*key).distinct().join(cache.select(*key), key, "left_anti")
    fetched = source.join(missing, key, "left_semi").dropDuplicates(key)
    return cache.withColumn("fetched", F.lit(False)).unionByName(fetched.withColumn("fetched", F.lit(True)))
