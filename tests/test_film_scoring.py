"""Film lists against plain versions over all pairs of users and films."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabmine.plans import films
from tabmine.sources.tables import load_table
from tests.oracle import assert_same

FACTORS = "key long, features array<float>"


def test_recommendation_lists_equal_numpy(spark, sf0001):
    rm = films._default_model(spark, sf0001)
    users, items = (t.collect() for t in films._factors(rm))
    ratings = load_table(spark, sf0001, "film_ratings").collect()
    score = np.array([u.features for u in users]) @ np.array([i.features for i in items]).T
    place = {i.movie_id: n for n, i in enumerate(items)}

    def lists(known):
        found = {}
        for row, user in enumerate(users):
            own = score[row].copy()
            own[[place[m] for m in known.get(user.user_id, ()) if m in place]] = -np.inf
            best = np.argsort(-own, kind="stable")[:10]
            found[user.user_id] = [items[n].movie_id for n in best if own[n] > -np.inf]
        return found

    def by_user(rows):
        found = {}
        for r in rows:
            found.setdefault(r.user_id, set()).add(r.movie_id)
        return found

    def same(got, want):
        """Equal lists, but for films whose scores differ by less than the numbers' precision."""
        row = {u.user_id: n for n, u in enumerate(users)}
        assert got.keys() == want.keys()
        for user in want:
            a, b = ([score[row[user], place[m]] for m in films_of] for films_of in (got[user], want[user]))
            assert np.allclose(a, b, atol=1e-5) and len(a) == len(b)

    rated = by_user(ratings)
    unseen = {}
    for r in sorted(films.recommend_unseen_top10(spark, sf0001).collect()):
        unseen.setdefault(r.user_id, []).append(r.movie_id)
    same(unseen, {u: m for u, m in lists(rated).items() if m})
    assert not any(set(m) & rated[u] for u, m in unseen.items())

    train, test = by_user(rm.train.collect()), by_user(rm.test.collect())
    hits = films.recommendation_hits(spark, sf0001).collect()
    both = {u: m for u, m in lists(train).items() if u in test}
    same({r.user_id: r.recommended for r in hits}, both)
    assert all(r.held_out == sorted(test[r.user_id]) for r in hits)
    assert all(r.hits == len(set(r.held_out) & set(r.recommended)) for r in hits)
    shares = films.recommendation_hit_shares(spark, sf0001).first()
    total = sum(r.hits for r in hits)
    assert shares.hit_share == pytest.approx(total / sum(len(r.recommended) for r in hits))
    assert shares.recovered_share == pytest.approx(total / sum(len(r.held_out) for r in hits))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_similar_films_equal_sql(spark, data_root, table):
    assert_same(films.similar_films(spark, f"{data_root}/{table}"), f"{data_root}/{table}", films.SIMILAR_FILMS_SQL)


def test_titled_predictions(spark, sf0001):
    rows = films.titled_rating_predictions(spark, sf0001)
    titles = {r.movie_id: r.title for r in load_table(spark, sf0001, "films").collect()}
    found = rows.collect()
    assert found and rows.columns == ["user_id", "movie_id", "rating", "prediction", "title"]
    assert all(r.title == titles[r.movie_id] and r.prediction == r.prediction for r in found)
    mean = load_table(spark, sf0001, "film_ratings").agg(F.avg("rating")).first()[0]
    error = films.titled_prediction_error(spark, sf0001).first()
    assert error.scored >= len(found)
    assert error.rmse < 1.2 * np.sqrt(np.mean([(r.rating - mean) ** 2 for r in found]))
