"""Factorisation jobs, keyed tables, topic publishing and exactly-once stream ingest."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmine.plans import films, numbers, posts
from tabmine.sources import keyed
from tabmine.sources.records import RejectedRecords, decode_records
from tabmine.streaming.topics import decode_messages, read_quarantine
from tests.oracle import duck


def _factors(model):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    return users, items


def test_rating_split_is_keyed(spark, sf001):
    rows = films.rating_holdout_split(spark, sf001)
    sides = rows.groupBy("user_id", "movie_id").agg(F.countDistinct("is_test").alias("n"))
    assert sides.where("n > 1").count() == 0
    assert rows.count() == spark.read.parquet(f"{sf001}/film_ratings.parquet").count()


def test_rating_split_share_at_scale(spark, data_root):
    rows = films.rating_holdout_split(spark, os.path.join(data_root, "sf0.1"))
    pairs = rows.select("user_id", "movie_id", "is_test").distinct()
    n = pairs.count()
    assert n >= 10_000
    assert abs(pairs.where("is_test").count() / n - 0.1) <= 0.01


def test_rmse_and_prediction_laws(spark, sf001):
    rm = films.rating_model(spark, sf001)
    got = films.film_rating_model_rmse(spark, sf001).first()
    test_rows = rm.test.count()
    raw = spark.read.parquet(f"{sf001}/film_ratings.parquet").where("rating is not null").count()
    assert got.n_train + test_rows == raw
    scored = films.film_held_out_predictions(spark, sf001)
    mean = rm.train.agg(F.avg("rating")).first()[0]
    baseline = scored.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert got.n_scored == scored.count()
    assert got.rmse <= baseline
    users, items = _factors(rm.model)
    dense = scored.join(rm.users, "user_id").join(rm.films, "movie_id").limit(100).collect()
    for r in dense:
        assert r.prediction == pytest.approx(float(users[r.user] @ items[r.item]), rel=1e-4, abs=1e-4)


def test_top10_laws(spark, sf001):
    rm = films._default_model(spark, sf001)
    recs = films.recommend_top10_all_users(spark, sf001).collect()
    users, items = _factors(rm.model)
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == rm.model.userFactors.count()
    ids = {r.user_id: r.user for r in rm.users.collect()}
    fids = {r.movie_id: r.item for r in rm.films.collect()}
    for u, rows in list(by_user.items())[:50]:
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, len(items)) + 1))
        assert all(a.score > b.score or (a.score == b.score and a.movie_id < b.movie_id)
                   for a, b in zip(rows, rows[1:]))
        for r in rows:
            assert r.score == pytest.approx(float(users[ids[u]] @ items[fids[r.movie_id]]), rel=1e-4, abs=1e-4)


def test_unseen_top10_laws(spark, sf001):
    recs = films.recommend_unseen_top10(spark, sf001)
    rated = spark.read.parquet(f"{sf001}/film_ratings.parquet").select("user_id", "movie_id")
    assert recs.join(rated, ["user_id", "movie_id"], "left_semi").count() == 0
    rows = recs.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for u, rs in by_user.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert all(a.score > b.score or (a.score == b.score and a.movie_id < b.movie_id) for a, b in zip(rs, rs[1:]))
    rm = films._default_model(spark, sf001)
    n_items = rm.model.itemFactors.count()
    seen = rated.distinct().join(rm.films, "movie_id").groupBy("user_id").count()
    short = {u for u, rs in by_user.items() if len(rs) < 10}
    for r in seen.where(F.col("user_id").isin(list(short) or [-1])).collect():
        assert len(by_user[r.user_id]) == n_items - r["count"]


def test_top20_titles(spark, sf001):
    rows = films.film_top20_for_user(spark, sf001, [1]).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) in (0, 20) or len(rows) == films.rating_model(spark, sf001).model.itemFactors.count()
    assert all(r.score == round(r.score, 2) for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert a.score > b.score or (a.score == b.score and a.movie_id < b.movie_id)
    assert not films.film_top20_for_user(spark, sf001, [-5]).collect()


def test_latest_ratings_batches_agree(spark, odd_dir):
    ratings = spark.read.parquet(f"{odd_dir}/film_ratings.parquet")
    once = films.latest_ratings(None, ratings)
    first, second = ratings.randomSplit([0.3, 0.7], seed=3)
    twice = films.latest_ratings(films.latest_ratings(None, second), first)
    again = films.latest_ratings(once, ratings)
    a, b, c = (sorted(map(tuple, d.collect())) for d in (once, twice, again))
    assert a == b == c


def test_catalogue_lookup(spark, sf001):
    assert [r.movie_id for r in films.film_lookup(spark, sf001, [1, 1, 99999999]).collect()] == [1]


def test_post_upsert_keeps_last_line(spark, odd_dir):
    got = {r.id: tuple(r) for r in posts.post_document_upsert(spark, odd_dir).collect()}
    lines = duck(odd_dir, "SELECT value FROM read_parquet('" + f"{odd_dir}/posts.parquet" + "')")
    want = {}
    for (value,) in lines:
        try:
            obj = json.loads(value)
        except ValueError:
            continue
        if not isinstance(obj, dict) or any(k not in obj for k in posts.POST_FIELDS):
            continue
        if not (obj["id"] is None or (isinstance(obj["id"], int) and not isinstance(obj["id"], bool))):
            continue
        if any(obj[k] is not None and not isinstance(obj[k], str) for k in ("user", "text", "place", "country")):
            continue
        want[obj["id"]] = tuple(obj[k] for k in posts.POST_FIELDS)
    assert got == want


def test_decode_rejects_and_strict_mode(spark):
    # Made-up JSON lines covering each way a line can fail.
    lines = spark.createDataFrame(
        [('{"id": 1, "user": "u", "text": "t\\tx", "place": null, "country": "C", "extra": 5}',),
         ('{"id": "1", "user": "u", "text": "t", "place": "p", "country": "C"}',),
         ('{"user": "u", "text": "t", "place": "p", "country": "C"}',),
         ('{"id": 2, "user": "u", "text": "t", "pl',), ("[1, 2]",), (None,)], "value string")
    valid, rejected = decode_records(lines, "value", posts.POST_FIELDS)
    assert [tuple(r) for r in valid.collect()] == [(1, "u", "t\tx", None, "C")]
    assert rejected.count() == 5
    with pytest.raises(RejectedRecords):
        decode_records(lines, "value", posts.POST_FIELDS, strict=True)


def test_messages_decode_rules(spark):
    # Made-up message payloads, one per rule.
    vals = [b'{"number": 4}', b'{"number": null}', b'{"number": "4"}', b'{"num": 4}', b"\xff\xfe", b"nope",
            None, b'{"number": 6, "x": 1}']
    df = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(vals)],
                               "topic string, partition int, offset long, timestamp timestamp_ntz, key binary, value binary")
    got = {r.offset: (r.number, r.reject_reason is None) for r in decode_messages(df).collect()}
    assert {o for o, (_, ok) in got.items() if ok} == {0, 1, 7}
    assert got[0][0] == 4 and got[1][0] is None


def _batch_valid_messages(spark, folder):
    raw = spark.read.parquet(folder)
    d = decode_messages(raw)
    return sorted(tuple(r) for r in d.where("reject_reason is null").select(
        "topic", "partition", "offset", "timestamp", "number").collect())


def test_stream_restart_with_new_files(spark, odd_dir, scratch):
    src = f"{scratch}/topic"
    msgs = spark.read.parquet(f"{odd_dir}/messages.parquet")
    parts = msgs.randomSplit([0.5, 0.3, 0.2], seed=9)
    work = f"{scratch}/work"
    parts[0].write.mode("append").parquet(src)
    numbers.ingest_topic_folder(spark, src, work)
    parts[1].write.mode("append").parquet(src)
    parts[2].write.mode("append").parquet(src)
    numbers.ingest_topic_folder(spark, src, work)
    sink = numbers.ingest_topic_folder(spark, src, work)
    got = sorted(tuple(r) for r in sink.select("topic", "partition", "offset", "timestamp", "number").collect())
    assert got == _batch_valid_messages(spark, src)
    rejected = read_quarantine(spark, f"{work}/messages")
    assert rejected.count() + len(got) == msgs.count()


def test_even_numbers(spark, sf001):
    rows = numbers.even_numbers(spark, sf001).collect()
    assert rows and all(r.number % 2 == 0 for r in rows)
    assert [(-r.number, r.partition, r.offset) for r in rows] == sorted((-r.number, r.partition, r.offset) for r in rows)


def test_publish_round_trip(spark, odd_dir):
    msgs = films.publish_ratings_topic(spark, odd_dir)
    assert msgs.where("key is not null").count() == 0
    schema = "user_id long, movie_id long, rating double, rated_at timestamp_ntz"
    back = msgs.select(F.from_json(F.col("value").cast("string"), schema,
                                   {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r")).select("r.*")
    want = spark.read.parquet(f"{odd_dir}/film_ratings.parquet")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_keyed_upsert_later_batch_wins(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    incoming = spark.createDataFrame([(2, "c", 0), (2, "d", 1), (3, "e", 0)], "k long, v string, pos int")
    got = sorted(map(tuple, keyed.upsert(stored, incoming, ["k"], batch_order=["pos"]).collect()))
    assert got == [(1, "a"), (2, "d"), (3, "e")]


def test_post_reload_changes_nothing(spark, odd_dir, scratch):
    lines = posts.positioned_lines(spark, f"{odd_dir}/posts.parquet")
    first, _ = posts.load_posts_keyed(spark, lines, None)
    keyed.write_keyed(first, f"{scratch}/v1")
    stored = keyed.load_keyed(spark, f"{scratch}/v1")
    again, _ = posts.load_posts_keyed(spark, lines, stored)
    middle = lines.count() // 2
    half_a = lines.where(F.col("row") < middle)
    half_b = lines.where(F.col("row") >= middle)
    a, _ = posts.load_posts_keyed(spark, half_a, None)
    keyed.write_keyed(a, f"{scratch}/a")
    both, _ = posts.load_posts_keyed(spark, half_b, keyed.load_keyed(spark, f"{scratch}/a"))
    want = sorted(map(tuple, first.collect()), key=repr)
    assert sorted(map(tuple, again.collect()), key=repr) == want
    assert len(want) == len({r[0] for r in want})
    assert sorted(map(tuple, both.collect()), key=repr) == want


def test_running_mention_counts_survive_restarts(spark, sf001, scratch):
    from tabmine.operators.text import mention_counts
    from tabmine.streaming import mentions

    lines = spark.read.parquet(f"{sf001}/posts.parquet")
    first, second = lines.randomSplit([0.6, 0.4], seed=4)
    inbox, work = f"{scratch}/inbox", f"{scratch}/state"
    first.write.mode("append").text(inbox)
    mentions.run_mention_counts(spark, inbox, work)
    mentions.run_mention_counts(spark, inbox, work)
    second.write.mode("append").text(inbox)
    mentions.run_mention_counts(spark, inbox, work)
    got = {r.mention: r.occurrences for r in mentions.current_counts(spark, work).collect()}
    valid = posts.post_records_decode(spark, sf001)
    want = {r.mention: r.occurrences
            for r in mention_counts(valid, "text", F.col("country") == "Indonesia").collect()}
    assert got == want
    quarantined = read_quarantine(spark, f"{work}/posts").count()
    assert quarantined == posts.decoded_posts(spark, sf001).rejected.count()


def test_backlog_split_into_batches_gives_same_sink(spark, odd_dir, scratch):
    src = f"{scratch}/topic"
    msgs = spark.read.parquet(f"{odd_dir}/messages.parquet")
    for part in msgs.randomSplit([0.25, 0.25, 0.25, 0.25], seed=2):
        part.write.mode("append").parquet(src)
    sink = numbers.ingest_topic_folder(spark, src, f"{scratch}/work", max_files_per_batch=1)
    cols = ["topic", "partition", "offset", "timestamp", "number"]
    assert sorted(tuple(r) for r in sink.select(*cols).collect()) == _batch_valid_messages(spark, src)
    commits = [f for f in os.listdir(f"{scratch}/work/checkpoint/commits") if not f.startswith(".")]
    assert len(commits) > 1


def test_ratings_by_month_counts_every_row(spark, sf0001):
    from tests.oracle import duck

    got = sorted((r.month, r.ratings, round(r.mean_rating, 9)) for r in films.ratings_by_month(spark, sf0001).collect())
    want = duck(sf0001, "SELECT CAST(date_trunc('month', rated_at) AS DATE), count(*), round(avg(rating), 9) "
                        "FROM film_ratings GROUP BY 1 ORDER BY 1")
    assert got == [tuple(r) for r in want]
