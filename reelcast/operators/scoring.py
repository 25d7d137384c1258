"""Rating prediction and all-item top-n scoring for factor models.

Pair predictions (a known list of (user, movie) rows) are joins and one
native expression. All-item ranking scores every candidate movie for every
user without materialising the user x movie product as rows: scores are
dense matrix products over bounded chunks of users inside pandas tasks, and
only each user's best ``n`` leave the task. The catalogue is broadcast in
blocks of bounded size; a final top-n per user merges the blocks' results (at
most blocks x n rows).
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcast.operators.common import attach_scalars
from reelcast.operators.ranking import top_n_per_key

# Movies that are broadcast together: about 50 MB with a hundred factors each.
ITEMS_PER_BLOCK = 50_000
# User-movie scores held at once: 8 MB for each matrix of a score's terms.
SCORES_AT_ONCE = 1_000_000


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def clip(x: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def content_score(genres: Column, profile: Column, quality: Column, popularity: Column,
                  vote_average: Column, movie_popularity: Column) -> Column:
    """2 * matched genre weights + quality closeness + popularity closeness.

    ``profile`` maps genre -> weight (at most ten entries); a genre listed
    twice counts twice. A closeness term is 0 when the user value is null or
    the movie value is missing or not positive.
    """
    genre_part = F.aggregate(F.coalesce(genres, F.array().cast("array<string>")), F.lit(0.0),
                             lambda acc, g: acc + F.coalesce(F.element_at(profile, g), F.lit(0.0)))
    genre_part = F.when(profile.isNull(), F.lit(0.0)).otherwise(genre_part)
    va_ok = vote_average.isNotNull() & ~F.isnan(vote_average) & (vote_average > 0)
    q_part = F.when(quality.isNotNull() & va_ok,
                    0.5 * F.greatest(F.lit(0.0), 1 - F.abs(vote_average - quality) / 5.0)).otherwise(0.0)
    pop_ok = movie_popularity.isNotNull() & ~F.isnan(movie_popularity) & (movie_popularity > 0)
    p_part = F.when(popularity.isNotNull() & pop_ok,
                    0.3 * F.greatest(F.lit(0.0),
                                     1 - F.abs(F.log1p(movie_popularity) - F.log1p(popularity)) / 5.0)
                    ).otherwise(0.0)
    return 2.0 * genre_part + q_part + p_part


def profile_maps(genre_profiles: DataFrame) -> DataFrame:
    """user_id -> map(genre -> weight); bounded by the ten kept genres."""
    return genre_profiles.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "weight"))).alias("profile"))


def pair_content_scores(pairs: DataFrame, genre_profiles: DataFrame, taste: DataFrame,
                        movies: DataFrame, default_quality: float | None = None,
                        default_popularity: float | None = None) -> DataFrame:
    """Add ``content`` to (user_id, movie_id) rows; unknown movies score 0."""
    m = movies.select("movie_id", "genres", F.col("vote_average").alias("_va"),
                      F.col("popularity").alias("_mp"), F.lit(True).alias("_known"))
    j = (pairs.join(profile_maps(genre_profiles), "user_id", "left")
         .join(taste, "user_id", "left").join(m, "movie_id", "left"))
    q = F.col("avg_quality") if default_quality is None else F.coalesce("avg_quality", F.lit(default_quality))
    p = F.col("avg_popularity") if default_popularity is None else F.coalesce("avg_popularity", F.lit(default_popularity))
    score = content_score(F.col("genres"), F.col("profile"), q, p, F.col("_va"), F.col("_mp"))
    return j.select(*pairs.columns, F.when(F.col("_known"), score).otherwise(F.lit(0.0)).alias("content"))


def predict_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, params: DataFrame,
                  content_col: str | None = None) -> DataFrame:
    """mu + b_u + b_i + p_u . q_i (+ weight * content), clipped to 1..5.

    ``users`` (user_id, bias, factors), ``items`` (movie_id, bias, factors),
    ``params`` one row with mu and content_weight. Exactly mu when the user
    or the movie is unknown or the value is not a number.
    """
    u = users.select("user_id", F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    i = items.select("movie_id", F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    j = attach_scalars(pairs.join(u, "user_id", "left").join(i, "movie_id", "left"),
                       params.select("mu", "content_weight"))
    raw = F.col("mu") + F.col("_bu") + F.col("_bi") + dot(F.col("_pu"), F.col("_qi"))
    if content_col is not None:
        raw = raw + F.col("content_weight") * F.col(content_col)
    known = F.col("_bu").isNotNull() & F.col("_bi").isNotNull() & raw.isNotNull() & ~F.isnan(raw)
    pred = F.when(known, clip(raw)).otherwise(F.col("mu"))
    return j.select(*pairs.columns, pred.alias("prediction"))


# ---------------------------------------------------------------- all-item ranking

OUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _block_top_n(n: int, mu: float, content_weight: float, pop_penalty: float, use_content: bool):
    def chunked(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return _frame([], [], [])
        item_ids = items["movie_id"].to_numpy(dtype=object)
        order = np.argsort(item_ids.astype(str), kind="stable")
        rank_of = np.empty(len(order), dtype=np.int64)
        rank_of[order] = np.arange(len(order))
        pos = {m: k for k, m in enumerate(item_ids)} if "seen" in users.columns else {}
        Q = np.vstack(items["factors"].to_numpy())
        H = np.vstack(items["genre_vector"].to_numpy()) if use_content else None
        step = max(1, SCORES_AT_ONCE // len(items))
        return pd.concat([score(users.iloc[i:i + step].reset_index(drop=True), items, item_ids, rank_of, pos, Q, H)
                          for i in range(0, len(users), step)], ignore_index=True)

    def score(users: pd.DataFrame, items: pd.DataFrame, item_ids: np.ndarray, rank_of: np.ndarray, pos: dict,
              Q: np.ndarray, H: np.ndarray | None) -> pd.DataFrame:
        P = np.vstack(users["factors"].to_numpy())
        S = mu + users["bias"].to_numpy()[:, None] + items["bias"].to_numpy()[None, :] + P @ Q.T
        if use_content:
            W = np.vstack(users["genre_vector"].to_numpy())
            va = items["vote_average"].to_numpy(dtype=float)
            mp = items["popularity"].to_numpy(dtype=float)
            uq = users["quality"].to_numpy(dtype=float)[:, None]
            up = users["user_popularity"].to_numpy(dtype=float)[:, None]
            va_ok = (np.nan_to_num(va, nan=0.0) > 0)[None, :]
            mp_ok = (np.nan_to_num(mp, nan=0.0) > 0)[None, :]
            q_term = np.where(va_ok & ~np.isnan(uq),
                              0.5 * np.maximum(0.0, 1 - np.abs(va[None, :] - uq) / 5.0), 0.0)
            with np.errstate(invalid="ignore"):
                p_term = np.where(mp_ok & ~np.isnan(up),
                                  0.3 * np.maximum(0.0, 1 - np.abs(np.log1p(np.where(mp_ok, mp[None, :], 0.0))
                                                                   - np.log1p(up)) / 5.0), 0.0)
            content = 2.0 * (W @ H.T) + q_term + p_term
            pop = np.nan_to_num(mp, nan=0.0)
            S = S + content_weight * content - pop_penalty * np.log1p(np.maximum(pop, 0.0))[None, :]
        if "seen" in users.columns:
            for r, seen in enumerate(users["seen"].to_numpy()):
                if seen is not None and len(seen):
                    cols = [pos[m] for m in seen if m in pos]
                    if cols:
                        S[r, cols] = -np.inf
        out_u, out_m, out_s = [], [], []
        uids = users["user_id"].to_numpy(dtype=object)
        for r in range(S.shape[0]):
            row = S[r]
            valid = np.isfinite(row)
            idx = np.nonzero(valid)[0]
            if idx.size == 0:
                continue
            if idx.size > n:  # sort only what reaches the n-th best score
                idx = idx[row[idx] >= np.partition(row[idx], idx.size - n)[idx.size - n]]
            keep = idx[np.lexsort((rank_of[idx], -row[idx]))][:n]
            out_u.extend([uids[r]] * len(keep))
            out_m.extend(item_ids[keep].tolist())
            out_s.extend(row[keep].tolist())
        return _frame(out_u, out_m, out_s)
    return chunked


def _frame(users: list, movies: list, scores: list) -> pd.DataFrame:
    return pd.DataFrame({"user_id": pd.Series(users, dtype=object),
                         "movie_id": pd.Series(movies, dtype=object),
                         "score": pd.Series(scores, dtype="float64")})


def top_n_all_items(users: DataFrame, items: DataFrame, mu: float, n: int = 20,
                    content_weight: float = 0.0, pop_penalty: float = 0.0,
                    use_content: bool = False) -> DataFrame:
    """Each user's n best candidate movies, (user_id, rank, movie_id, score).

    users: user_id, bias, factors[, genre_vector, quality, user_popularity][, seen]
    items: movie_id, bias, factors[, genre_vector, vote_average, popularity]
    Ties are broken by movie_id ascending.

    Movies are broadcast in blocks of about ``ITEMS_PER_BLOCK`` and users are
    scored where they lie, in Arrow batches, once per block; neither side is
    shuffled, and memory depends on neither's size.
    """
    fn = _block_top_n(n, float(mu), float(content_weight), float(pop_penalty), use_content)
    item_cols = ["movie_id", "bias", "factors"] + (["genre_vector", "vote_average", "popularity"] if use_content else [])
    user_cols = ["user_id", "bias", "factors"] + (["genre_vector", "quality", "user_popularity"] if use_content else []) + (
        ["seen"] if "seen" in users.columns else [])
    spark, users = users.sparkSession, users.select(*user_cols)

    def against(block: DataFrame) -> DataFrame:
        movies = spark.sparkContext.broadcast(block.select(*item_cols).toPandas())

        def score_batches(batches):
            for pdf in batches:
                yield fn(pdf.reset_index(drop=True), movies.value)

        return users.mapInPandas(score_batches, OUT_SCHEMA)

    blocks = max(1, math.ceil(items.count() / ITEMS_PER_BLOCK))
    of_block = F.pmod(F.xxhash64("movie_id"), F.lit(blocks))
    cands = reduce(DataFrame.union, [against(items.where(of_block == k)) for k in range(blocks)])
    ranked = top_n_per_key(cands, "user_id", [F.desc("score"), F.asc("movie_id")], n)
    return ranked.select("user_id", "rank", "movie_id", "score")


def pool_lists(users: DataFrame, pool: DataFrame, n: int = 20, seeded: bool = True) -> DataFrame:
    """Per-user lists drawn from a small ranked pool (at most a few dozen rows).

    With at most n pool movies every user gets the whole pool in pool order;
    otherwise, with ``seeded``, each user gets the n pool movies with the
    smallest MD5(user_id | movie_id), ranked by that hash. Without
    ``seeded`` everyone gets the first n of the pool.
    """
    packed = pool.agg(F.array_sort(F.collect_list(F.struct("rank", "movie_id"))).alias("_pool"),
                      F.count(F.lit(1)).alias("_k"))
    ids = F.transform(F.col("_pool"), lambda s: s["movie_id"])
    if seeded:
        hashed = F.array_sort(F.transform(ids, lambda m: F.struct(
            F.md5(F.concat(F.col("user_id"), F.lit("|"), m)).alias("h"), m.alias("movie_id"))))
        drawn = F.when(F.col("_k") <= n, ids).otherwise(
            F.slice(F.transform(hashed, lambda s: s["movie_id"]), 1, n))
    else:
        drawn = F.slice(ids, 1, n)
    out = attach_scalars(users.select("user_id"), packed).select(
        "user_id", F.posexplode(drawn).alias("p", "movie_id"))
    return out.select("user_id", (F.col("p") + 1).cast("int").alias("rank"), "movie_id")
