"""Table jobs against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from sheetlens.plans import air, cells, listings, survey

from .compare import assert_same_rows

CASES = {
    "top_values_price": (listings.top_values_price, listings.PRICE_TOP_VALUES_SQL),
    "top_values_city": (listings.top_values_city, listings.CITY_TOP_VALUES_SQL),
    "top_values_seller": (listings.top_values_seller, listings.SELLER_TOP_VALUES_SQL),
    "value_counts_city": (listings.value_counts_city, listings.CITY_VALUE_COUNTS_SQL),
    "value_counts_bedrooms": (listings.value_counts_bedrooms, listings.BEDROOM_VALUE_COUNTS_SQL),
    "value_counts_has_parking": (listings.value_counts_has_parking, listings.PARKING_VALUE_COUNTS_SQL),
    "count_by_city_type": (listings.count_by_city_type, listings.CITY_TYPE_COUNTS_SQL),
    "page_count_listings": (listings.page_count_listings, listings.LISTINGS_PAGE_COUNT_SQL),
    "table_stats_listings": (listings.table_stats_listings, listings.LISTINGS_TABLE_STATS_SQL),
    "drop_missing_listings_price": (listings.drop_missing_listings_price, listings.PRICE_DROP_MISSING_SQL),
    "scatter_points_listings": (listings.scatter_points_listings, listings.AREA_PRICE_POINTS_SQL),
    "select_numeric_listings": (listings.select_numeric_listings, listings.LISTINGS_NUMERIC_SQL),
    "fill_mean_listings_price": (listings.fill_mean_listings_price, listings.PRICE_MEAN_FILL_SQL),
    "fill_median_listings_bedrooms": (listings.fill_median_listings_bedrooms, listings.BEDROOMS_MEDIAN_FILL_SQL),
    "describe_numeric_price": (listings.describe_numeric_price, listings.PRICE_SUMMARY_SQL),
    "box_stats_price_by_type": (listings.box_stats_price_by_type, listings.PRICE_BOX_BY_TYPE_SQL),
    "box_outliers_price_by_type": (listings.box_outliers_price_by_type, listings.PRICE_OUTLIERS_BY_TYPE_SQL),
    "page_survey": (survey.page_survey, survey.SURVEY_PAGE_THREE_SQL),
    "count_by_region": (survey.count_by_region, survey.REGION_COUNTS_SQL),
    "describe_numeric_income": (survey.describe_numeric_income, survey.INCOME_SUMMARY_SQL),
    "handle_missing_survey": (survey.handle_missing_survey, survey.CLEANED_SURVEY_SQL),
    "count_by_station_status": (air.count_by_station_status, air.STATION_STATUS_COUNTS_SQL),
    "fill_median_air_pm25": (air.fill_median_air_pm25, air.PM25_MEDIAN_FILL_SQL),
    "box_stats_pm25_by_station": (air.box_stats_pm25_by_station, air.PM25_BOX_BY_STATION_SQL),
    "describe_numeric_pm25": (air.describe_numeric_pm25, air.PM25_SUMMARY_SQL),
    "corr_cells_air": (air.corr_cells_air, air.AIR_CORR_CELLS_SQL),
    "null_tokens_listing_cells": (cells.null_tokens_listing_cells, cells.LISTING_CELLS_NULLED_SQL),
    "missing_report_listings": (listings.missing_report_listings, listings.LISTINGS_MISSING_REPORT_SQL),
    "distinct_counts_listings": (listings.distinct_counts_listings, listings.LISTINGS_DISTINCT_COUNTS_SQL),
    "describe_any_city": (listings.describe_any_city, listings.CITY_TEXT_SUMMARY_SQL),
    "table_stats_air": (air.table_stats_air, air.AIR_TABLE_STATS_SQL),
    "box_stats_wait_by_region": (survey.box_stats_wait_by_region, survey.WAIT_BOX_BY_REGION_SQL),
    "missing_report_air": (air.missing_report_air, air.AIR_MISSING_REPORT_SQL),
    "column_roles_air": (air.column_roles_air, air.AIR_COLUMN_ROLES_SQL),
    "select_numeric_survey": (survey.select_numeric_survey, survey.SURVEY_NUMERIC_SQL),
    "token_missing_report_listing_cells": (
        cells.token_missing_report_listing_cells,
        cells.LISTING_CELLS_TOKEN_COUNTS_SQL,
    ),
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf001, f)}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    actual = job(spark, sf001).toPandas()
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected)
