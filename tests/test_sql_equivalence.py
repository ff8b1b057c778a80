"""Jobs whose result SQL can state are compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tabmine.plans import films, grocery, houses, numbers, occupancy, pickups, placements, posts, vehicles
from tests.oracle import assert_same

CASES = [
    (occupancy.sensor_correlation_matrix, occupancy.SENSOR_CORRELATION_MATRIX_SQL),
    (occupancy.sensor_rank_correlation_matrix, occupancy.SENSOR_RANK_CORRELATION_MATRIX_SQL),
    (occupancy.occupancy_feature_vectors, occupancy.OCCUPANCY_FEATURE_VECTORS_SQL),
    (placements.placement_counts_by_gender, placements.PLACEMENT_COUNTS_BY_GENDER_SQL),
    (placements.placement_status_index, placements.PLACEMENT_STATUS_INDEX_SQL),
    (placements.frequent_values_exact, placements.FREQUENT_VALUES_EXACT_SQL),
    (pickups.pickup_row_count, pickups.PICKUP_ROW_COUNT_SQL),
    (houses.typed_house_sales, houses.TYPED_HOUSE_SALES_SQL),
    (houses.house_price_by_zipcode, houses.HOUSE_PRICE_BY_ZIPCODE_SQL),
    (houses.house_size_labels, houses.HOUSE_SIZE_LABELS_SQL),
    (houses.house_price_correlations, houses.HOUSE_PRICE_CORRELATIONS_SQL),
    (houses.house_price_rank_correlation, houses.HOUSE_PRICE_RANK_CORRELATION_SQL),
    (houses.table_profile, houses.TABLE_PROFILE_SQL),
    (houses.house_sales_quarantine, houses.HOUSE_SALES_QUARANTINE_SQL),
    (posts.post_records_decode, posts.POST_RECORDS_DECODE_SQL),
    (posts.indonesia_mention_totals, posts.INDONESIA_MENTION_TOTALS_SQL),
    (posts.indonesia_top_mentions, posts.INDONESIA_TOP_MENTIONS_SQL),
    (posts.posts_per_author, posts.POSTS_PER_AUTHOR_SQL),
    (posts.post_word_counts, posts.POST_WORD_COUNTS_SQL),
    (posts.posts_containing_text, posts.POSTS_CONTAINING_TEXT_SQL),
    (films.films_per_genre, films.FILMS_PER_GENRE_SQL),
    (films.films_with_ratings, films.FILMS_WITH_RATINGS_SQL),
    (films.film_catalogue_upsert, films.FILM_CATALOGUE_UPSERT_SQL),
    (films.film_lookup, films.FILM_LOOKUP_SQL),
    (films.latest_ratings_upsert, films.LATEST_RATINGS_UPSERT_SQL),
    (vehicles.vehicle_mpg_by_class_year, vehicles.VEHICLE_MPG_BY_CLASS_YEAR_SQL),
    (vehicles.vehicle_mpg_pivot, vehicles.VEHICLE_MPG_PIVOT_SQL),
    (vehicles.vehicle_full_names, vehicles.VEHICLE_FULL_NAMES_SQL),
    (grocery.reorder_rate_by_department, grocery.REORDER_RATE_BY_DEPARTMENT_SQL),
    (films.genre_rating_averages, films.GENRE_RATING_AVERAGES_SQL),
    (pickups.pickups_per_hour_and_base, pickups.PICKUPS_PER_HOUR_AND_BASE_SQL),
    (posts.mentions_by_country, posts.MENTIONS_BY_COUNTRY_SQL),
    (grocery.basket_size_distribution, grocery.BASKET_SIZE_DISTRIBUTION_SQL),
    (films.user_rating_activity, films.USER_RATING_ACTIVITY_SQL),
    (occupancy.room_occupancy_by_hour, occupancy.ROOM_OCCUPANCY_BY_HOUR_SQL),
    (numbers.number_stream_ingest, numbers.VALID_MESSAGES_SQL),
    (numbers.even_numbers, numbers.EVEN_NUMBERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, digits=9)
