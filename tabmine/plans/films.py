"""Film jobs: keyed split, factorisation models and recommendations, catalogue loads and lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.functions.scalar import split_literal
from tabmine.operators import evaluation as V
from tabmine.operators import features as E
from tabmine.operators import recommend as R
from tabmine.operators.relational import attach_labels, rows_for_keys
from tabmine.plans.store import materialize, save_model, shared
from tabmine.session import work_path
from tabmine.sources import keyed
from tabmine.sources.files import read_delimited
from tabmine.sources.tables import load_table
from tabmine.streaming.topics import publish_json

SPLIT_SEED = 1800009193
TEST_SHARE = 0.1


def rating_holdout_split(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE,
                         seed: int = SPLIT_SEED) -> DataFrame:
    """Every rating row with ``is_test``, decided by a hash of the user and film ids and the seed."""
    ratings = load_table(spark, data_dir, "film_ratings")
    return E.split_rows(ratings, test_share, seed, key=["user_id", "movie_id"], flag="is_test")


@dataclass
class RatingModel:
    model: object
    users: DataFrame
    films: DataFrame
    train: DataFrame
    test: DataFrame
    saved_at: str = ""


def _id_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    def build():
        ratings = load_table(spark, data_dir, "film_ratings")
        users = materialize(spark, R.dense_ids(ratings, "user_id", "user"), "user_ids")
        films = materialize(spark, R.dense_ids(ratings, "movie_id", "item"), "film_ids")
        R.check_dense(users, "user")
        R.check_dense(films, "item")
        return users, films
    return shared(spark, ("film_ids", data_dir), build)


def _split_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    def build():
        users, films = _id_tables(spark, data_dir)
        marked = rating_holdout_split(spark, data_dir).where(F.col("rating").isNotNull())
        dense = marked.join(users, "user_id").join(films, "movie_id")
        train = materialize(spark, dense.where(~F.col("is_test")).drop("is_test"), "ratings_train")
        test = materialize(spark, dense.where("is_test").drop("is_test"), "ratings_test")
        return train, test
    return shared(spark, ("film_split", data_dir), build)


def rating_model(spark: SparkSession, data_dir: str, rank: int = 10, max_iter: int = 5,
                 reg: float = 0.01, seed: int = 1) -> RatingModel:
    """ALS fitted on the training side of the keyed split, once per session and setting."""
    def build() -> RatingModel:
        users, films = _id_tables(spark, data_dir)
        train, test = _split_sides(spark, data_dir)
        # ALS partitions the ratings into its own user and item blocks, so no repartition is needed.
        model = R.fit_als(train, "user", "item", "rating", rank, max_iter, reg, seed)
        return RatingModel(model, users, films, train, test, save_model(spark, model, "rating_model"))
    return shared(spark, ("rating_model", data_dir, rank, max_iter, reg, seed), build)


#: Ranks and regularisations to choose from.
MODEL_SETTINGS = tuple((rank, reg) for rank in (5, 10, 20) for reg in (0.01, 0.1))
MODEL_COMPARISON = "rank int, regularisation double, fold_rmse array<double>, rmse double, chosen boolean"


@dataclass
class ModelSelection:
    comparison: DataFrame
    model: ALSModel | None
    saved_at: str


def select_rating_model(spark: SparkSession, data_dir: str, settings: tuple[tuple[int, float], ...] = MODEL_SETTINGS,
                        folds: int = 3, seed: int = SPLIT_SEED) -> ModelSelection:
    """Compare model settings by cross-validation and fit the best one on all ratings; the model is saved for scoring.

    All rows of a user and film are in one fold.  Of equal errors, the lower rank wins, then the stronger regularisation.
    Without any error to compare (too few ratings), nothing is chosen.
    """
    def build() -> ModelSelection:
        users, films = _id_tables(spark, data_dir)
        rated = load_table(spark, data_dir, "film_ratings").where(F.col("rating").isNotNull())
        fold = F.pmod(F.xxhash64(F.lit(seed), "user_id", "movie_id"), F.lit(folds)).cast("int").alias("fold")
        dealt = materialize(spark, rated.join(users, "user_id").join(films, "movie_id").select("user", "item", "rating", fold),
                            "rating_folds")
        if dealt.select("fold").distinct().count() < folds:
            return ModelSelection(spark.createDataFrame([(*s, [], None, False) for s in settings], MODEL_COMPARISON), None, "")
        errors = R.compare_factor_models(dealt, "user", "item", "rating", "fold", folds, settings)
        means = [None if None in e else sum(e) / folds for e in errors]
        known = [(m, rank, -reg) for m, (rank, reg) in zip(means, settings) if m is not None]
        best = (min(known)[1], -min(known)[2]) if known else None
        rows = [(*s, e, m, s == best) for s, e, m in zip(settings, errors, means)]
        model = R.fit_als(dealt, "user", "item", "rating", rank=best[0], reg=best[1]) if best else None
        return ModelSelection(spark.createDataFrame(rows, MODEL_COMPARISON), model,
                              save_model(spark, model, "selected_rating_model") if model else "")
    return shared(spark, ("model_selection", data_dir, settings, folds, seed), build)


def rating_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of each model setting, and which one was chosen."""
    return select_rating_model(spark, data_dir).comparison


def film_held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings whose user and film were seen in training, with the model's estimate."""
    rm = rating_model(spark, data_dir)
    scored = R.predict_ratings(rm.model, rm.test)
    return scored.select("user_id", "movie_id", "rating", F.col("prediction").cast("double").alias("prediction"))


def film_rating_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the rank-10 factor model, with the training and scored row counts."""
    rm = rating_model(spark, data_dir)
    scored = film_held_out_predictions(spark, data_dir)
    error = V.rmse(scored, "rating", "prediction")
    return spark.createDataFrame([(error, rm.train.count(), scored.count())],
                                 "rmse double, n_train long, n_scored long")


def _factors(rm: RatingModel) -> tuple[DataFrame, DataFrame]:
    """User and film factors under their source ids."""
    users = rm.model.userFactors.withColumnRenamed("id", "user").join(rm.users, "user").select("user_id", "features")
    films = rm.model.itemFactors.withColumnRenamed("id", "item").join(rm.films, "item").select("movie_id", "features")
    return users, films


def film_top20_for_user(spark: SparkSession, data_dir: str, user_ids: list[int] | None = None,
                        k: int = 20) -> DataFrame:
    """The ``k`` films with the highest predicted rating for the chosen users, with titles from one join.

    Scores are then rounded to cents and ranked, ties by lower movie id.
    """
    users, films = _factors(rating_model(spark, data_dir))
    wanted = spark.createDataFrame([(u,) for u in ([1] if user_ids is None else user_ids)], "user_id long").distinct()
    best = R.best_items(users.join(wanted, "user_id", "left_semi"), films, k, "user_id", "movie_id")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    ranked = best.withColumn("score", F.round("score", 2)).withColumn("rank", F.row_number().over(order))
    titled = R.enrich_ranked(ranked, load_table(spark, data_dir, "films"), "movie_id", ["title"])
    return titled.select("user_id", "rank", "movie_id", "title", "score")


def _default_model(spark: SparkSession, data_dir: str) -> RatingModel:
    return rating_model(spark, data_dir, rank=10, max_iter=10, reg=0.1, seed=1)


def recommend_top10_all_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scored films for every training user, written as a table."""
    users, films = _factors(_default_model(spark, data_dir))
    return materialize(spark, R.best_items(users, films, k, "user_id", "movie_id"), "recommendations")


def _films_by_user(ratings: DataFrame, name: str) -> DataFrame:
    """Each user's distinct films as one array."""
    return ratings.groupBy("user_id").agg(F.array_sort(F.collect_set("movie_id")).alias(name))


def recommend_unseen_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scored films each training user has never rated (in any split)."""
    users, films = _factors(_default_model(spark, data_dir))
    known = _films_by_user(load_table(spark, data_dir, "film_ratings"), "known")
    return R.best_items(users.join(known, "user_id", "left"), films, k, "user_id", "movie_id", "known")


def recommendation_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How many held-out films each user's ``k`` best recommendations recover.

    Films that the user rated in training are not recommended.  One row per user with films on both sides:
    ``held_out``, ``recommended`` (best first) and ``hits``, the films in both.
    """
    rm = _default_model(spark, data_dir)
    users, films = _factors(rm)
    both = _films_by_user(rm.test, "held_out").join(_films_by_user(rm.train, "known"), "user_id")
    best = R.best_items(users.join(both, "user_id"), films, k, "user_id", "movie_id", "known")
    listed = F.transform(F.array_sort(F.collect_list(F.struct("rank", "movie_id"))), lambda r: r["movie_id"])
    lists = both.join(best.groupBy("user_id").agg(listed.alias("recommended")), "user_id", "left")
    lists = lists.withColumn("recommended", F.coalesce("recommended", F.array().cast("array<long>")))
    hits = F.size(F.array_intersect("held_out", "recommended")).alias("hits")
    return materialize(spark, lists.select("user_id", "held_out", "recommended", hits), "recommendation_hits")


def recommendation_hit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over all users: the share of recommendations that hit, and the share of held-out films recovered."""
    hits = F.sum("hits")
    return recommendation_hits(spark, data_dir).agg(
        F.count("*").alias("users"), (hits / F.sum(F.size("recommended"))).alias("hit_share"),
        (hits / F.sum(F.size("held_out"))).alias("recovered_share"))


#: Columns of film and rating files, by position.
FILM_FILE = "movie_id BIGINT, title STRING, genres STRING"
RATING_FILE = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ"


def film_file_averages(spark: SparkSession, films_path: str, ratings_path: str, sep: str = "::") -> DataFrame:
    """Every film of a delimited file with the number and mean of its non-null ratings in another one.

    Both files have a header line.  Repeated and later ratings of a pair all count.
    """
    films = read_delimited(spark, films_path, sep, header=True, schema=FILM_FILE)
    ratings = read_delimited(spark, ratings_path, sep, header=True, schema=RATING_FILE)
    per_film = ratings.groupBy("movie_id").agg(F.count("rating").alias("ratings"), F.avg("rating").alias("mean_rating"))
    return films.join(per_film, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("ratings", F.lit(0)).alias("ratings"), "mean_rating")


def unlisted_film_ratings(spark: SparkSession, films_path: str, ratings_path: str, sep: str = "::") -> DataFrame:
    """How many ratings of a delimited file there are, and how many of them are of films missing from the films file."""
    films = read_delimited(spark, films_path, sep, header=True, schema=FILM_FILE).select("movie_id", F.lit(1).alias("listed")).distinct()
    ratings = read_delimited(spark, ratings_path, sep, header=True, schema=RATING_FILE)
    return ratings.join(films, "movie_id", "left").agg(F.count("*").alias("ratings"), F.count_if(F.col("listed").isNull()).alias("unlisted"))


def _row_split_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with a prediction, after a split by row and a fit with default settings."""
    def build() -> DataFrame:
        users, films = _id_tables(spark, data_dir)
        rated = load_table(spark, data_dir, "film_ratings").where(F.col("rating").isNotNull())
        marked = materialize(spark, E.split_rows(rated, TEST_SHARE, SPLIT_SEED, key=None, flag="is_test")
                             .join(users, "user_id").join(films, "movie_id"), "ratings_by_row")
        model = R.fit_als(marked.where(~F.col("is_test")), "user", "item", "rating")
        scored = R.predict_ratings(model, marked.where("is_test"))
        return materialize(spark, scored.select("user_id", "movie_id", "rating", F.col("prediction").cast("double")),
                           "row_predictions")
    return shared(spark, ("row_predictions", data_dir), build)


def titled_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings with their prediction and the film's title; films outside the catalogue give no row."""
    return attach_labels(_row_split_predictions(spark, data_dir), load_table(spark, data_dir, "films"),
                         "movie_id", "movie_id", ["title"])


def titled_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root mean squared error over all scored held-out ratings, untitled films included."""
    error = F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))
    return _row_split_predictions(spark, data_dir).agg(F.count("*").alias("scored"), error.alias("rmse"))


def similar_films(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` films that the same users rated most alike, for every film, by the latest rating of each pair."""
    rated = latest_ratings(None, load_table(spark, data_dir, "film_ratings")).where(F.col("rating").isNotNull())
    alike = R.similar_items(rated, k, "user_id", "movie_id", "rating")
    titles = load_table(spark, data_dir, "films").select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("similar_title"))
    return R.enrich_ranked(alike, titles, "similar_movie_id", ["similar_title"]).select(
        "movie_id", "rank", "similar_movie_id", "similar_title", "similarity")


# ------------------------------------------------------------- catalogue

CATALOGUE_NAMES = ["movie_id", "title", "genres"]


def load_catalogue(path: str, source: DataFrame) -> None:
    """Rename the source columns and merge them into the keyed catalogue at ``path``; incoming rows win whole."""
    keyed.merge_into(path, source.toDF(*CATALOGUE_NAMES), ["movie_id"])


def film_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue into an empty keyed table, then load the same file again."""
    path = work_path(spark, "film_catalogue") + "/films"
    for _ in range(2):
        load_catalogue(path, load_table(spark, data_dir, "films"))
    return keyed.read_table(spark, path)


def film_lookup(spark: SparkSession, data_dir: str, movie_ids: list[int] | None = None) -> DataFrame:
    """Whole catalogue rows for the given ids, read from the keyed table."""
    def build() -> str:
        path = work_path(spark, "film_catalogue") + "/films"
        load_catalogue(path, load_table(spark, data_dir, "films"))
        return path
    return keyed.lookup(spark, shared(spark, ("film_catalogue", data_dir), build), "movie_id",
                        [1] if movie_ids is None else movie_ids)


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows and mean rating per calendar month of ``rated_at``, a wall-clock time."""
    ratings = load_table(spark, data_dir, "film_ratings")
    month = F.trunc(F.col("rated_at").cast("date"), "month").alias("month")
    return ratings.groupBy(month).agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))


def films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct films per genre after splitting the pipe-separated genre lists."""
    films = load_table(spark, data_dir, "films")
    genres = films.select("movie_id", F.explode(split_literal("genres", "|")).alias("genre"))
    return genres.groupBy("genre").agg(F.countDistinct("movie_id").alias("films"))


def films_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows of films that have at least one rating row (a semi-join, never multiplying rows)."""
    films = load_table(spark, data_dir, "films")
    rated = load_table(spark, data_dir, "film_ratings").select("movie_id")
    return rows_for_keys(films, rated, "movie_id")


def latest_ratings(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge ratings keyed by user and film: latest ``rated_at`` wins, then the higher rating, null lowest."""
    return keyed.upsert(stored, batch.select("user_id", "movie_id", "rating", "rated_at"),
                        ["user_id", "movie_id"], order_by=["rated_at", "rating"], later_batch_wins=False)


def merge_ratings(spark: SparkSession, table: str | None, batch: DataFrame, out: str) -> DataFrame:
    """Merge a batch of ratings into the keyed table stored at ``table`` (None: empty) and write it to ``out``."""
    stored = keyed.load_keyed(spark, table) if table else None
    keyed.write_keyed(latest_ratings(stored, batch), out)
    return keyed.load_keyed(spark, out)


def latest_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every rating into an empty table keyed by user and film, at a path of its own.

    Later batches are merged with :func:`merge_ratings`; the winner per pair
    does not depend on how the rows were split into batches.
    """
    base = work_path(spark, "latest_ratings")
    return merge_ratings(spark, None, load_table(spark, data_dir, "film_ratings"), f"{base}/v1")


def publish_ratings_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row as a key-less UTF-8 JSON message, written to a folder topic and read back."""
    path = work_path(spark, "ratings_topic") + "/messages"
    ratings = load_table(spark, data_dir, "film_ratings")
    publish_json(ratings, "parquet", {"path": path})
    return spark.read.parquet(path).select("key", "value")


FILMS_PER_GENRE_SQL = """
SELECT genre, CAST(count(DISTINCT movie_id) AS BIGINT) AS films
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM films) GROUP BY genre
"""

FILMS_WITH_RATINGS_SQL = """
SELECT * FROM films f WHERE EXISTS (SELECT 1 FROM film_ratings r WHERE r.movie_id = f.movie_id)
"""

FILM_CATALOGUE_UPSERT_SQL = "SELECT DISTINCT movie_id, title, genres FROM films"

FILM_LOOKUP_SQL = "SELECT movie_id, title, genres FROM films WHERE movie_id IN (1)"

LATEST_RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
  FROM film_ratings) WHERE rn = 1
"""


def genre_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating rows per genre; a film counts under every genre it lists (once each).

    Ratings join the exploded catalogue on the film id; the catalogue side is
    catalogue-sized, so the planner can broadcast it and the blockbuster film
    never concentrates in one task.  Null ratings are counted as rows but not
    averaged.
    """
    films = load_table(spark, data_dir, "films")
    genres = films.select("movie_id", F.explode(F.array_distinct(split_literal("genres", "|"))).alias("genre"))
    ratings = load_table(spark, data_dir, "film_ratings").select("movie_id", "rating")
    return ratings.join(genres, "movie_id").groupBy("genre").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"))


GENRE_RATING_AVERAGES_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM films)
SELECT g.genre, avg(r.rating) AS avg_rating, CAST(count(*) AS BIGINT) AS ratings, CAST(count(r.rating) AS BIGINT) AS rated
FROM film_ratings r JOIN g ON r.movie_id = g.movie_id GROUP BY g.genre
"""


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rating rows, non-null ratings, mean rating, first and last rating time."""
    ratings = load_table(spark, data_dir, "film_ratings")
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))


USER_RATING_ACTIVITY_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(rating) AS BIGINT) AS rated, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM film_ratings GROUP BY user_id
"""


SIMILAR_FILMS_SQL = """
WITH latest AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
    FROM film_ratings) WHERE rn = 1 AND rating IS NOT NULL),
norms AS (SELECT movie_id, sum(rating * rating) AS n FROM latest GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.rating * b.rating) AS dot
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING dot <> 0),
scored AS (
  SELECT p.movie_id, similar_movie_id, round(dot / sqrt(x.n * y.n), 6) AS similarity
  FROM pairs p JOIN norms x ON p.movie_id = x.movie_id JOIN norms y ON similar_movie_id = y.movie_id)
SELECT s.movie_id, CAST(row_number() OVER (PARTITION BY s.movie_id ORDER BY similarity DESC, similar_movie_id) AS INT) AS rank,
       similar_movie_id, f.title AS similar_title, similarity
FROM scored s LEFT JOIN films f ON f.movie_id = similar_movie_id QUALIFY rank <= 10
"""
