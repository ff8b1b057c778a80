"""Splitting, parsing and text counts on small hand-made inputs and on the post table."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabmine.functions import scalar as S
from tabmine.operators import relational as R
from tabmine.operators import text as T
from tabmine.plans import posts


def test_splits_keep_edge_tokens(spark):
    row = spark.createDataFrame([(" a  b ",)], "s string").select(
        S.split_whitespace("s").alias("w"), S.split_literal("s", " ").alias("l"),
        S.split_literal(F.lit("x|y||z"), "|").alias("p"), S.lower_tokens(F.lit(" A\tb\n\nC ")).alias("t")).first()
    assert row.w == ["", "a", "b", ""]
    assert row.l == ["", "a", "", "b", ""]
    assert row.p == ["x", "y", "", "z"]
    assert row.t == ["a", "b", "c"]


def test_strict_number_parsing(spark):
    cells = ["1.2e6 ", "412000.0", " 7 ", "NA", "n/a", "", None, "3.0", "-2", ".5", "1e", "12d"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select("c", S.parse_double("c").alias("d"), S.parse_whole("c").alias("i"),
                    S.cell_failed("c", "double").alias("fd"), S.cell_failed("c", "int").alias("fi")).collect()
    by = {r.c: r for r in got}
    assert by["1.2e6 "].d == 1.2e6 and by["412000.0"].d == 412000.0 and by[" 7 "].i == 7
    assert by["NA"].d is None and by["NA"].fd and by["n/a"].fd
    assert by[""].d is None and not by[""].fd and not by[None].fd
    assert by["3.0"].i is None and by["3.0"].fi and by["3.0"].d == 3.0
    assert by["-2"].i == -2 and by[".5"].d == 0.5
    assert by["1e"].fd and by["12d"].fd


def test_dates_flags_and_names(spark):
    # Made-up sale dates, flags and names.
    df = spark.createDataFrame([("20140502T000000", "1", "Ann", "Lee"), ("2014130", " 0 ", None, "X"),
                                ("20141340T000000", "2", "B", "")],
                               "d string, w string, a string, b string")
    rows = df.select(S.parse_compact_date("d").alias("d"), S.parse_flag("w").alias("w"),
                     S.join_strings(["a", "b"]).alias("n")).collect()
    assert str(rows[0].d) == "2014-05-02" and rows[0].w is True and rows[0].n == "Ann Lee"
    assert rows[1].d is None and rows[1].w is False and rows[1].n is None
    assert rows[2].d is None and rows[2].w is None and rows[2].n == "B "


def test_percent_error_and_rounding(spark):
    row = spark.createDataFrame([(200.0, 150.0, 0.0, 2.345)], "a double, p double, z double, r double").select(
        S.percent_error("a", "p").alias("e"), S.percent_error("z", "p").alias("ez"), S.round_to("r", 2).alias("r")).first()
    assert row.e == 25.0 and row.ez is None and row.r == pytest.approx(2.35)


def test_rules_first_match_wins(spark):
    df = spark.createDataFrame([(3500, None), (None, 6), (800, 1), (800, None), (1500, 3)], "s int, b int")
    got = R.label_by_rules(df, [((F.col("s") >= 3000) | (F.col("b") >= 5), "large"),
                                ((F.col("s") < 1000) & (F.col("b") <= 1), "small")], "medium", "c")
    assert [r.c for r in got.collect()] == ["large", "large", "small", "medium", "medium"]


def test_profile_counts(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "", 1.0), (2, "", None)], "k long, s string, d double")
    rows = R.profile_table(df).collect()
    assert [(r.position, r.column, r.type, r.rows, r.non_null) for r in rows] == [
        (1, "k", "bigint", 3, 3), (2, "s", "string", 3, 3), (3, "d", "double", 3, 1)]


def test_folded_word_counts_match_python(spark, sf001):
    valid = posts.post_records_decode(spark, sf001)
    got = {r.word: r["count"] for r in posts.post_word_counts_folded(spark, sf001).collect()}
    counts: Counter = Counter()
    for (text,) in valid.select("text").collect():
        if text is not None:
            counts.update(t for t in re.split("[ \t\n\r]+", text.lower()) if t)
    assert got == {w: c for w, c in counts.items() if c >= 2}


def test_mentions_keep_punctuation(spark):
    # Made-up post texts.
    df = spark.createDataFrame([("hi @ab, and @ab @ x@y @",), ("@ab @cd!",), (None,)], "text string")
    assert sorted(r.mention for r in T.extract_mentions(df, "text").collect()) == ["@ab", "@ab", "@ab,", "@cd!"]
    tot = T.mention_totals(df, "text").first()
    assert (tot.posts, tot.mentions) == (3, 4)


def test_word_counts_include_empty_pieces(spark):
    df = spark.createDataFrame([("a  b",), ("a b",), (None,)], "t string")
    got = {r.word: r["count"] for r in T.word_counts(df, "t", 1).collect()}
    assert got == {"a": 2, "b": 2, "": 1}


def test_decoded_text_is_exact(spark):
    # Made-up JSON lines: escaped and raw non-ASCII decode alike; tabs and line breaks are kept.
    raw = [json.dumps({"id": 1, "user": "u", "text": "café\tline\nnext", "place": "p", "country": "C"}),
           json.dumps({"id": 2, "user": "u", "text": "café", "place": "p", "country": "C"}, ensure_ascii=False)]
    df = spark.createDataFrame([(r,) for r in raw], "value string")
    got = {r.id: r.text for r in posts.decode_posts(df).valid.collect()}
    assert got == {1: "café\tline\nnext", 2: "café"}


def test_run_sql_binds_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "k long, v string")
    got = R.run_sql(spark, "SELECT k FROM t WHERE v = :v ORDER BY k", {"t": df}, {"v": "b"})
    assert [r.k for r in got.collect()] == [2, 3]


def test_nested_columns_pass_through_filters(spark):
    # Made-up parcels with a nested destination and tags.
    df = spark.createDataFrame(
        [(7, ("Harbour Road", 12), ["fragile", "cold"]), (8, ("Mill Lane", 3), []), (9, ("Harbour Road", 40), ["cold"])],
        "parcel long, destination struct<street:string, number:int>, tags array<string>")
    got = R.filter_nested(df, F.array_contains("tags", "cold") & (F.col("destination.number") > 20)).collect()
    assert [(r.parcel, r.destination.street, r.tags) for r in got] == [(9, "Harbour Road", ["cold"])]


def test_json_upsert_later_document_wins(spark):
    from tabmine.sources.keyed import upsert_json
    # Made-up documents.
    docs = spark.createDataFrame([('{"id": 1, "v": "a"}', 0), ('{"id": 1, "v": "b"}', 1), ("oops", 2),
                                  ('{"id": 2, "v": "c"}', 3)], "doc string, pos int")
    merged, rejected = upsert_json(None, docs, "doc", {"id": "integer", "v": "string"}, ["id"], position="pos")
    assert sorted(map(tuple, merged.collect())) == [(1, "b"), (2, "c")] and rejected.count() == 1
