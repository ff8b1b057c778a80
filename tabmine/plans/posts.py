"""Social-post jobs: decoding with a quarantine, mention and word counts, keyed load, text search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.operators import text as T
from tabmine.plans.store import materialize, shared
from tabmine.sources import keyed
from tabmine.sources.records import RejectedRecords, decode_json, decode_records, split_valid
from tabmine.sources.tables import load_table, table_path
from tabmine.session import work_path
from tabmine.streaming.mentions import POST_FIELDS

COUNTRY = "Indonesia"


@dataclass
class DecodedPosts:
    valid: DataFrame
    rejected: DataFrame


def decode_posts(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DecodedPosts:
    """Split raw JSON lines into typed posts and rejected lines with a reason."""
    valid, rejected = decode_records(raw, "value", POST_FIELDS, keep=keep, strict=strict)
    return DecodedPosts(valid, rejected)


def decoded_posts(spark: SparkSession, data_dir: str) -> DecodedPosts:
    """Decoded posts of the table, stored once per session together with the quarantine."""
    def build() -> DecodedPosts:
        # One parse pass: every line is stored once with its reject reason,
        # the valid rows are a filter of that table, and the quarantine is copied from it.
        stored = materialize(spark, decode_json(load_table(spark, data_dir, "posts"), "value", POST_FIELDS),
                             "posts_decoded")
        valid, rejected = split_valid(stored, POST_FIELDS)
        return DecodedPosts(valid, materialize(spark, rejected, "post_quarantine"))
    return shared(spark, ("posts", data_dir), build)


def post_records_decode(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed posts of every line that decodes; the rest go to the quarantine table, or fail the job if it is ``strict``."""
    posts = decoded_posts(spark, data_dir)
    first = posts.rejected.select("reject_reason").first() if strict else None
    if first:
        raise RejectedRecords(f"lines failed to decode, first reason: {first[0]}")
    return posts.valid


def _from_country(country: str):
    return F.col("country") == F.lit(country)


def indonesia_mention_totals(spark: SparkSession, data_dir: str, country: str = COUNTRY) -> DataFrame:
    """Posts from ``country`` and the mention occurrences in them."""
    return T.mention_totals(post_records_decode(spark, data_dir), "text", _from_country(country))


def indonesia_top_mentions(spark: SparkSession, data_dir: str, country: str = COUNTRY, k: int = 10) -> DataFrame:
    """The ``k`` most frequent mention texts in posts from ``country``."""
    return T.top_mentions(post_records_decode(spark, data_dir), "text", k, _from_country(country))


def posts_per_author(spark: SparkSession, data_dir: str, author: str = "user") -> DataFrame:
    """Decoded posts per author value; null is a group of its own."""
    return T.posts_per_author(post_records_decode(spark, data_dir), author)


def post_word_counts(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Case-sensitive counts of single-space pieces of the post texts, kept at ``min_count`` or more."""
    return T.word_counts(post_records_decode(spark, data_dir), "text", min_count)


def post_word_counts_folded(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Counts of lower-cased white-space tokens of the post texts, kept at ``min_count`` or more."""
    return T.folded_word_counts(post_records_decode(spark, data_dir), "text", min_count)


def country_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each country's posts apart from those of all other countries."""
    return T.group_keywords(post_records_decode(spark, data_dir), "text", "country", k)


def posts_containing(spark: SparkSession, posts: DataFrame, text: str) -> DataFrame:
    """Posts whose text holds ``text`` exactly, with the number of such posts on every row.

    The kept rows are stored once, so the count and any later use read them
    instead of filtering the posts again.
    """
    kept = materialize(spark, posts.where(F.col("text").contains(text)).select("id", "text"), "posts_matching")
    return kept.withColumn("matches", F.lit(kept.count()).cast("long"))


def posts_containing_text(spark: SparkSession, data_dir: str, text: str = "ka") -> DataFrame:
    """Decoded posts whose text contains ``text``, with the match count on every row."""
    return posts_containing(spark, post_records_decode(spark, data_dir), text)


def load_posts_keyed(spark: SparkSession, lines: DataFrame, stored: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Merge post lines into a table keyed by id; later lines win.

    ``lines`` carries ``value`` plus its position columns ``file`` and ``row``,
    which order lines of one batch.  The lines are decoded once and stored;
    returns ``(merged table, rejected lines)``.
    """
    decoded = materialize(spark, decode_json(lines, "value", POST_FIELDS, keep=("file", "row")), "post_lines")
    valid, rejected = split_valid(decoded, POST_FIELDS, keep=("file", "row"))
    incoming = valid.select(*POST_FIELDS, F.struct("file", "row").alias("__pos"))
    merged = keyed.upsert(stored, incoming, ["id"], batch_order=["__pos"])
    return merged, rejected


def positioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Post lines with their file and row position, the table's row order."""
    return spark.read.schema("value STRING").parquet(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def post_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts into a keyed table at a path of its own; undecodable lines go to a quarantine.

    Merging the same lines again into the stored table leaves it unchanged
    (see :func:`load_posts_keyed`), so a repeated load is safe.
    """
    base = work_path(spark, "post_documents")
    lines = positioned_lines(spark, table_path(data_dir, "posts"))
    table, rejected = load_posts_keyed(spark, lines, None)
    keyed.write_keyed(table, f"{base}/table")
    rejected.write.parquet(f"{base}/quarantine")
    return keyed.load_keyed(spark, f"{base}/table")


_VALID_POSTS = """
WITH j AS (SELECT value, try_cast(value AS JSON) AS v FROM posts),
t AS (SELECT *, json_type(v) AS jt,
        json_type(v, '$.id') AS t_id, json_type(v, '$.user') AS t_user, json_type(v, '$.text') AS t_text,
        json_type(v, '$.place') AS t_place, json_type(v, '$.country') AS t_country FROM j)
SELECT CAST(json_extract(v, '$.id') AS BIGINT) AS id, json_extract_string(v, '$.user') AS user,
       json_extract_string(v, '$.text') AS text, json_extract_string(v, '$.place') AS place,
       json_extract_string(v, '$.country') AS country
FROM t
WHERE jt = 'OBJECT' AND t_id IN ('UBIGINT', 'BIGINT', 'NULL') AND t_user IN ('VARCHAR', 'NULL')
  AND t_text IN ('VARCHAR', 'NULL') AND t_place IN ('VARCHAR', 'NULL') AND t_country IN ('VARCHAR', 'NULL')
"""

POST_RECORDS_DECODE_SQL = _VALID_POSTS

INDONESIA_MENTION_TOTALS_SQL = f"""
WITH p AS ({_VALID_POSTS})
SELECT CAST(count(*) AS BIGINT) AS posts,
       CAST(coalesce(sum(len(list_filter(string_split(text, ' '), lambda x: starts_with(x, '@') AND length(x) > 1))), 0) AS BIGINT) AS mentions
FROM p WHERE country = 'Indonesia'
"""

INDONESIA_TOP_MENTIONS_SQL = f"""
WITH p AS ({_VALID_POSTS}),
m AS (SELECT unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '@') AND length(x) > 1)) AS mention
      FROM p WHERE country = 'Indonesia' AND text IS NOT NULL),
c AS (SELECT mention, CAST(count(*) AS BIGINT) AS occurrences FROM m GROUP BY mention)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, mention) AS INTEGER) AS rank, mention, occurrences
FROM c ORDER BY occurrences DESC, mention LIMIT 10
"""

POSTS_PER_AUTHOR_SQL = f"""
WITH p AS ({_VALID_POSTS}) SELECT user, CAST(count(*) AS BIGINT) AS posts FROM p GROUP BY user
"""

POST_WORD_COUNTS_SQL = f"""
WITH p AS ({_VALID_POSTS}),
w AS (SELECT unnest(string_split(text, ' ')) AS word FROM p WHERE text IS NOT NULL)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY word HAVING count(*) >= 2
"""

POSTS_CONTAINING_TEXT_SQL = f"""
WITH p AS ({_VALID_POSTS}), k AS (SELECT id, text FROM p WHERE contains(text, 'ka'))
SELECT id, text, CAST((SELECT count(*) FROM k) AS BIGINT) AS matches FROM k
"""


def post_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post lines that failed to decode, with the reason."""
    return decoded_posts(spark, data_dir).rejected


def mentions_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent mention texts of each country, ties by text, ranked 1..k.

    Occurrences are counted per (country, mention) first, so each country's
    ranking window holds one row per distinct mention, not one per occurrence.
    """
    valid = post_records_decode(spark, data_dir).where(F.col("country").isNotNull())
    counts = valid.select("country", F.explode(T.mentions_in("text")).alias("mention")).groupBy(
        "country", "mention").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("country").orderBy(F.col("occurrences").desc(), F.col("mention").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "country", "rank", "mention", "occurrences")


MENTIONS_BY_COUNTRY_SQL = f"""
WITH p AS ({_VALID_POSTS}),
m AS (SELECT country, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '@') AND length(x) > 1)) AS mention
      FROM p WHERE country IS NOT NULL AND text IS NOT NULL),
c AS (SELECT country, mention, CAST(count(*) AS BIGINT) AS occurrences FROM m GROUP BY country, mention),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY occurrences DESC, mention) AS INTEGER) AS rank FROM c)
SELECT country, rank, mention, occurrences FROM r WHERE rank <= 10
"""
