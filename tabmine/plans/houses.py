"""Home-sale jobs: typing raw text with a quarantine, price reports, correlations and price models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.functions.scalar import cell_failed, parse_cell, percent_error
from tabmine.operators import evaluation as V
from tabmine.operators import features as E
from tabmine.operators import models as M
from tabmine.operators import stats as C
from tabmine.operators.relational import label_by_rules, profile_table, ranked_average
from tabmine.plans.store import materialize, save_model, shared
from tabmine.sources.tables import load_table

# How each raw text column of a sale is typed.
SALE_COLUMNS: dict[str, tuple[str, str]] = {
    "sale_date": ("date", "date8"),
    "price": ("price", "double"),
    "bedrooms": ("bedrooms", "int"),
    "bathrooms": ("bathrooms", "double"),
    "sqft_living": ("sqft_living", "int"),
    "sqft_lot": ("sqft_lot", "long"),
    "floors": ("floors", "double"),
    "waterfront": ("waterfront", "flag"),
    "yr_built": ("yr_built", "int"),
    "zipcode": ("zipcode", "text"),
    "lat": ("lat", "double"),
    "long": ("long", "double"),
}
PRICE_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot"]
CORRELATED_ATTRIBUTES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "yr_built", "lat", "long"]


def type_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed sales, quarantined raw rows with their failing column names)``.

    Every input row yields one typed row; a cell that is non-blank but does
    not parse is null there, and its raw row also goes to the quarantine.
    """
    typed_cols = [F.col("id")] + [parse_cell(src, kind).alias(out) for out, (src, kind) in SALE_COLUMNS.items()]
    failed = F.filter(
        F.array(*[F.when(cell_failed(src, kind), F.lit(src)) for _, (src, kind) in SALE_COLUMNS.items()]),
        lambda x: x.isNotNull())
    staged = raw.select(*raw.columns, failed.alias("failed_columns"))
    typed = staged.select(*typed_cols)
    quarantine = staged.where(F.size("failed_columns") > 0)
    return typed, quarantine


@dataclass
class TypedSales:
    typed: DataFrame
    quarantine: DataFrame


def typed_sales_tables(spark: SparkSession, data_dir: str) -> TypedSales:
    """Type the raw sales once per session and store both the typed table and the quarantine."""
    def build() -> TypedSales:
        typed, quarantine = type_sales(load_table(spark, data_dir, "house_sales"))
        return TypedSales(materialize(spark, typed, "typed_sales"), materialize(spark, quarantine, "sales_quarantine"))
    return shared(spark, ("typed_sales", data_dir), build)


def typed_house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per raw sale; unparseable cells are null (their rows are quarantined)."""
    return typed_sales_tables(spark, data_dir).typed


def house_price_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip codes as stored, by mean parsed price, highest first."""
    raw = load_table(spark, data_dir, "house_sales")
    return ranked_average(raw.select("zipcode", parse_cell("price", "double").alias("price")),
                          "zipcode", "price", "avg_price")


def house_size_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size class by ordered rules over living area and bedrooms."""
    typed = typed_house_sales(spark, data_dir).select("id", "sqft_living", "bedrooms")
    rules = [
        ((F.col("sqft_living") >= 3000) | (F.col("bedrooms") >= 5), "large"),
        ((F.col("sqft_living") < 1000) & (F.col("bedrooms") <= 1), "small"),
    ]
    return label_by_rules(typed, rules, "medium", "size_class")


def table_profile(spark: SparkSession, data_dir: str, table: str = "house_sales") -> DataFrame:
    """Each column of ``table`` with its short type name, the row count and its non-null count."""
    return profile_table(load_table(spark, data_dir, table))


def house_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of price with each numeric attribute over pairwise non-null rows."""
    typed = typed_house_sales(spark, data_dir)
    return C.target_correlations(typed, "price", CORRELATED_ATTRIBUTES)


def house_price_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of price and living area."""
    typed = typed_house_sales(spark, data_dir).select("price", "sqft_living").dropna()
    return C.spearman(typed, "price", "sqft_living", name="rho")


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales with a price and all four model features."""
    return typed_house_sales(spark, data_dir).dropna(subset=["price", *PRICE_FEATURES])


def house_price_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of price on the four features, plus r2 and n."""
    rows = price_rows(spark, data_dir)
    model = M.fit_linear(rows, PRICE_FEATURES, "price")
    summary = model.stages[-1].summary
    terms = [("intercept", float(model.stages[-1].intercept))]
    terms += list(zip(PRICE_FEATURES, map(float, model.stages[-1].coefficients)))
    terms += [("r2", float(summary.r2)), ("n", float(summary.numInstances))]
    return spark.createDataFrame(terms, "term string, coefficient double")


@dataclass
class PriceModel:
    model: object
    train: DataFrame
    test: DataFrame
    saved_at: str = ""


SPLIT_SEED = 42


def price_model(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> PriceModel:
    """The penalised price model on a keyed three-quarter split, fitted once per session."""
    def build() -> PriceModel:
        rows = price_rows(spark, data_dir)
        marked = E.split_rows(rows, 0.75, seed, key=["id", "sale_date", "price"], flag="is_train")
        train = materialize(spark, marked.where("is_train").drop("is_train"), "price_train")
        test = materialize(spark, marked.where(~F.col("is_train")).drop("is_train"), "price_test")
        model = M.fit_elastic_net(train, PRICE_FEATURES, "price", reg=0.3, l1_ratio=0.8, max_iter=10)
        return PriceModel(model, train, test, save_model(spark, model, "price_model"))
    return shared(spark, ("price_model", data_dir, seed), build)


def house_price_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, iterations and train/test quality of the penalised model, as name/value rows."""
    pm = price_model(spark, data_dir)
    summary = M.regression_summary(pm.model)
    test_r2 = V.r_squared(M.score(pm.model, pm.test), "price", "prediction")
    n_train, n_test = summary["n"], pm.test.count()
    values = [("intercept", summary["intercept"])]
    values += [(f"coef_{f}", c) for f, c in zip(PRICE_FEATURES, summary["coefficients"])]
    values += [
        ("iterations", float(summary["iterations"])),
        ("train_rmse", summary["rmse"]),
        ("train_r2", summary["r2"]),
        ("train_r2_adjusted", V.adjusted_r2_value(summary["r2"], n_train, len(PRICE_FEATURES))),
        ("test_r2", test_r2),
        ("n_train", float(n_train)),
        ("n_test", float(n_test)),
    ]
    return spark.createDataFrame(values, "name string, value double")


def house_price_test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sales with the penalised model's prediction and signed percent error."""
    pm = price_model(spark, data_dir)
    scored = M.score(pm.model, pm.test)
    return scored.select("id", "price", "prediction",
                         percent_error(F.col("price"), F.col("prediction")).alias("pct_error"))


def house_price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training sale with the penalised model's prediction and residual, in price units."""
    pm = price_model(spark, data_dir)
    return M.residuals(pm.model, pm.train, "price", ["id", "price", "prediction"])


def house_price_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit's objective value at its start and after each iteration."""
    history = M.regression_summary(price_model(spark, data_dir).model)["objective_history"]
    return spark.createDataFrame(list(enumerate(history)), "iteration int, objective double")


def score_price_scenarios(spark: SparkSession, data_dir: str, scenarios: DataFrame) -> DataFrame:
    """Predict prices of what-if houses given as raw text columns ``scenario_id`` and the features."""
    pm = price_model(spark, data_dir)
    typed = scenarios.select(
        F.col("scenario_id").cast("int"),
        *[parse_cell(F.col(f).cast("string"), SALE_COLUMNS[f][1]).alias(f) for f in PRICE_FEATURES])
    return M.score_scenarios(pm.model, typed, "scenario_id", PRICE_FEATURES)


# ------------------------------------------------------------- oracles

_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_WHOLE = "'[+-]?[0-9]+'"


def _dbl(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _whole(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_WHOLE}) THEN TRY_CAST(trim({c}) AS {t}) END"


TYPED_HOUSE_SALES_SQL = f"""
SELECT id,
  TRY_STRPTIME(substr(nullif(trim(date), ''), 1, 8), '%Y%m%d')::DATE AS sale_date,
  {_dbl('price')} AS price, {_whole('bedrooms', 'INTEGER')} AS bedrooms, {_dbl('bathrooms')} AS bathrooms,
  {_whole('sqft_living', 'INTEGER')} AS sqft_living, {_whole('sqft_lot', 'BIGINT')} AS sqft_lot,
  {_dbl('floors')} AS floors,
  CASE trim(waterfront) WHEN '1' THEN true WHEN '0' THEN false END AS waterfront,
  {_whole('yr_built', 'INTEGER')} AS yr_built, nullif(trim(zipcode), '') AS zipcode,
  {_dbl('lat')} AS lat, {_dbl('long')} AS long
FROM house_sales
"""

HOUSE_PRICE_BY_ZIPCODE_SQL = f"""
SELECT zipcode, avg({_dbl('price')}) AS avg_price FROM house_sales GROUP BY zipcode
"""

HOUSE_SIZE_LABELS_SQL = f"""
WITH t AS ({TYPED_HOUSE_SALES_SQL})
SELECT id, sqft_living, bedrooms,
  CASE WHEN coalesce(sqft_living >= 3000, false) OR coalesce(bedrooms >= 5, false) THEN 'large'
       WHEN coalesce(sqft_living < 1000 AND bedrooms <= 1, false) THEN 'small'
       ELSE 'medium' END AS size_class
FROM t
"""

HOUSE_PRICE_CORRELATIONS_SQL = f"""
WITH t AS ({TYPED_HOUSE_SALES_SQL}),
pairs AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{a}' AS feature, price AS y, CAST({a} AS DOUBLE) AS x FROM t" for a in CORRELATED_ATTRIBUTES
) + """)
SELECT feature,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < 2 THEN NULL
       WHEN stddev_samp(x) FILTER (WHERE y IS NOT NULL) = 0 OR stddev_samp(y) FILTER (WHERE x IS NOT NULL) = 0 THEN NULL
       ELSE covar_samp(y, x) / (stddev_samp(x) FILTER (WHERE y IS NOT NULL) * stddev_samp(y) FILTER (WHERE x IS NOT NULL)) END AS corr,
  CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS n
FROM pairs GROUP BY feature
"""

HOUSE_PRICE_RANK_CORRELATION_SQL = f"""
WITH t AS (SELECT price, CAST(sqft_living AS DOUBLE) AS area FROM ({TYPED_HOUSE_SALES_SQL})
           WHERE price IS NOT NULL AND sqft_living IS NOT NULL),
r AS (SELECT (rank() OVER (ORDER BY price) + count(*) OVER (PARTITION BY price) - 1 + rank() OVER (ORDER BY price)) / 2.0 AS rp,
             (rank() OVER (ORDER BY area) + count(*) OVER (PARTITION BY area) - 1 + rank() OVER (ORDER BY area)) / 2.0 AS ra
      FROM t)
SELECT CASE WHEN count(*) < 2 OR stddev_samp(rp) = 0 OR stddev_samp(ra) = 0 THEN NULL ELSE corr(rp, ra) END AS rho,
       CAST(count(*) AS BIGINT) AS n FROM r
"""

TABLE_PROFILE_SQL = """
SELECT CAST(ord AS INTEGER) AS position, column_name AS "column", type, rows, non_null FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT {i + 1} AS ord, '{c}' AS column_name, '{t}' AS type, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count({c}) AS BIGINT) AS non_null FROM house_sales"
    for i, (c, t) in enumerate([("id", "bigint")] + [(c, "string") for c in [
        "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront",
        "yr_built", "zipcode", "lat", "long"]])
) + "\n) ORDER BY ord"


def house_sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales holding a cell that does not parse, with the names of the failing columns."""
    return typed_sales_tables(spark, data_dir).quarantine


def _failed(c: str, kind: str) -> str:
    parsed = {"double": _dbl(c), "int": _whole(c, "INTEGER"), "long": _whole(c, "BIGINT"),
              "flag": f"CASE trim({c}) WHEN '1' THEN true WHEN '0' THEN false END",
              "date8": f"TRY_STRPTIME(substr(nullif(trim({c}), ''), 1, 8), '%Y%m%d')",
              "text": f"nullif(trim({c}), '')"}[kind]
    return f"CASE WHEN nullif(trim({c}), '') IS NOT NULL AND ({parsed}) IS NULL THEN '{c}' END"


HOUSE_SALES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, list_filter([""" + ", ".join(_failed(src, kind) for src, kind in SALE_COLUMNS.values()) + """],
                        lambda x: x IS NOT NULL) AS failed_columns
  FROM house_sales) WHERE len(failed_columns) > 0
"""
