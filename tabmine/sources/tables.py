"""Declared schemas of the workload tables and a loader that never infers types.

Each table is one Parquet file ``<name>.parquet`` below a data folder.  Reading
with a declared schema skips the footer-merging inference pass and keeps the
column types stable when a file is rewritten by another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the raw inputs, as DDL.  Text-typed numeric columns hold the
# raw CSV cell; typing them is the job's duty.
SCHEMAS: dict[str, str] = {
    "order_lines_prior": "order_id BIGINT, product_id BIGINT, add_to_cart_order INT, reordered INT",
    "order_lines_train": "order_id BIGINT, product_id BIGINT, add_to_cart_order INT, reordered INT",
    "products": "product_id BIGINT, product_name STRING, aisle_id INT, department_id INT",
    "film_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ",
    "films": "movie_id BIGINT, title STRING, genres STRING",
    "house_sales": (
        "id BIGINT, date STRING, price STRING, bedrooms STRING, bathrooms STRING, "
        "sqft_living STRING, sqft_lot STRING, floors STRING, waterfront STRING, "
        "yr_built STRING, zipcode STRING, lat STRING, long STRING"
    ),
    "room_readings": (
        "reading_id BIGINT, room STRING, date TIMESTAMP_NTZ, Temperature DOUBLE, Humidity DOUBLE, "
        "Light DOUBLE, CO2 DOUBLE, HumidityRatio DOUBLE, Occupancy INT"
    ),
    "placements": (
        "sl_no BIGINT, gender STRING, ssc_p STRING, ssc_b STRING, hsc_p STRING, hsc_b STRING, "
        "hsc_s STRING, degree_p STRING, degree_t STRING, workex STRING, etest_p STRING, "
        "specialisation STRING, mba_p STRING, status STRING, salary DOUBLE"
    ),
    "pickups": "dt STRING, lat DOUBLE, lon DOUBLE, base STRING",
    "posts": "value STRING",
    "messages": (
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, key BINARY, value BINARY"
    ),
    "vehicles": (
        "id BIGINT, year STRING, make STRING, model STRING, VClass STRING, comb08 STRING, "
        "city08 STRING, highway08 STRING, fuelType STRING"
    ),
    "insurance_holders": "holder_id BIGINT, age INT, bmi DOUBLE, children INT, smoker STRING, charges DOUBLE",
    "appliance_readings": (
        "reading_id BIGINT, date TIMESTAMP_NTZ, Appliances DOUBLE, "
        + "".join(f"T{i} DOUBLE, RH_{i} DOUBLE, " for i in range(1, 10))
        + "T_out DOUBLE, Press_mm_hg DOUBLE, RH_out DOUBLE, Windspeed DOUBLE, Visibility DOUBLE"
    ),
    "accidents": "accident_id BIGINT, Start_Lat DOUBLE, Start_Lng DOUBLE, End_Lat DOUBLE, End_Lng DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one workload table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
