"""Alternating least squares on small random ratings."""

import numpy as np
from pyspark.sql import functions as F

from reelcast.operators import factors
from reelcast.operators.factors import fit_factors, fit_products, least_squares


def test_few_and_many_ratings_solve_the_same_equations():
    rnd, rank, penalty = np.random.default_rng(3), 6, 0.3
    sizes = np.array([2, 9, 1, 6, 2, 25_000])
    q, y = rnd.normal(size=(sizes.sum(), rank)), rnd.normal(size=sizes.sum())
    found, begin = least_squares(q, y, sizes, penalty), np.cumsum(sizes) - sizes
    for vector, i, n in zip(found, begin, sizes):
        own = q[i: i + n]
        wanted = np.linalg.solve(own.T @ own + penalty * n * np.eye(rank), own.T @ y[i: i + n])
        np.testing.assert_allclose(vector, wanted, rtol=1e-4, atol=1e-6)


def test_users_are_the_best_answer_to_the_movies(spark):
    rows = [(u, m, float((u * 7 + m * 3) % 5 - 2)) for u in range(30) for m in range(12) if (u + m) % 3]
    ratings = spark.createDataFrame(rows, "uidx int, iidx int, left double")
    users, movies = (dict(df.collect()) for df in fit_factors(ratings, 8, 3, 0.1, 42))
    assert len(users) == 30 and len(movies) == 12
    for u in users:
        q = np.array([movies[m] for v, m, _ in rows if v == u])
        y = np.array([left for v, _, left in rows if v == u])
        wanted = np.linalg.solve(q.T @ q + 0.1 * len(y) * np.eye(8), q.T @ y)
        np.testing.assert_allclose(users[u], wanted, rtol=1e-3, atol=1e-5)
    again = fit_factors(ratings.orderBy(F.desc("iidx")), 8, 3, 0.1, 42)[0]
    np.testing.assert_allclose([users[r.id] for r in again.collect()], [r.factors for r in again.collect()], rtol=1e-3, atol=1e-4)


def test_fitted_rows_carry_their_product(spark, monkeypatch):
    monkeypatch.setattr(factors, "PARTITION_ROWS", 40)
    rows = [(u, m, float((u * 7 + m * 3) % 5 - 2) if (u + m) % 4 and u != 9 and m != 5 else None) for u in range(20) for m in range(8)]
    ratings = spark.createDataFrame(rows, "uidx int, iidx int, left double").withColumn("name", F.concat(F.lit("u"), "uidx"))
    fitted, movies = fit_products(ratings, 4, 3, 0.1, 42)
    found, movies = fitted.collect(), dict(movies.collect())
    # what is not fitted gets a product too, unless its user or movie has no fitted row
    assert {(r.uidx, r.iidx) for r in found} == {(u, m) for u, m, _ in rows if u != 9 and m != 5}
    users = {r.name: r.factors for r in found if r.factors is not None}
    assert len(users) == 19 and sum(r.factors is not None for r in found) == 19 and set(movies) == set(range(8)) - {5}
    np.testing.assert_allclose([r.interaction for r in found], [np.dot(users[r.name], movies[r.iidx]) for r in found], rtol=1e-9, atol=1e-12)
