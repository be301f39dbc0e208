"""Jobs over the property listings sheet (``listings``).

Each job takes a session and the folder holding the tables and returns a
DataFrame; the docstring says what the profile or cleaning view would show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import charts, cleaning, columns, correlation, paging, profile, repairs
from ..session import scratch_path
from ..sources import csv as csv_source
from .tables import load

TABLE = "listings"

# The cleaning plan a user submits before exporting the listings sheet.
EXPORT_PLAN = {
    "city": "drop",
    "district": "fill",
    "price": "mean",
    "area_m2": "median",
    "bedrooms": "median",
    "floors": "mean",
    "has_parking": "mean",
    "listed_at": "drop",
}

# A plan of drops, means and medians across text, numeric and boolean columns.
REPAIR_PLAN = {
    "seller_code": "median",
    "city": "drop",
    "price": "median",
    "area_m2": "mean",
    "bathrooms": "mean",
    "has_parking": "drop",
    "description": "drop",
}


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, TABLE)


def box_stats_price_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of price per property type."""
    return charts.box_stats(listings(spark, tables_dir), "property_type", "price")


def box_stats_price_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of price per bedroom count, a coded category."""
    return charts.box_stats(listings(spark, tables_dir), "bedrooms", "price")


def box_outliers_price_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose price lies beyond its property type's box-plot fences."""
    return charts.box_outliers(listings(spark, tables_dir), "property_type", "price")


def fill_mean_listings_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with missing prices filled by the mean price."""
    return cleaning.fill_mean(listings(spark, tables_dir), "price")


def fill_median_listings_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with missing bedroom counts filled by the exact median."""
    return cleaning.fill_median(listings(spark, tables_dir), "bedrooms")


def handle_missing_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings repaired by a plan of drops, means and medians."""
    return cleaning.handle_missing(listings(spark, tables_dir), REPAIR_PLAN)


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings repaired by the export plan."""
    return cleaning.handle_missing(listings(spark, tables_dir), EXPORT_PLAN)


def clean_then_describe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of price after the export plan's repairs."""
    return profile.describe_numeric(clean_listings(spark, tables_dir), "price")


def compare_repairs_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What dropping or filling the gaps of each column would do to the numbers in listings."""
    return repairs.compare_repairs(listings(spark, tables_dir))


def select_numeric_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.select_numeric(listings(spark, tables_dir))


def column_roles_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.column_roles(listings(spark, tables_dir))


def as_categorical_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with bedrooms turned into a group label."""
    return columns.as_categorical(listings(spark, tables_dir), "bedrooms")


def distinct_counts_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.distinct_counts(listings(spark, tables_dir))


def distinct_counts_approx_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.distinct_counts_approx(listings(spark, tables_dir))


def drop_missing_listings_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing(listings(spark, tables_dir), "price")


def scatter_points_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the area against price scatter plot."""
    return charts.scatter_points(listings(spark, tables_dir), "area_m2", "price")


def corr_matrix_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.corr_matrix(listings(spark, tables_dir))


def corr_bands_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.corr_bands(listings(spark, tables_dir))


def count_by_city_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.count_by(listings(spark, tables_dir), "city", "property_type")


def page_listings_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listings with their row number and browse page, in the order of the stored file."""
    numbered = paging.number_in_file_order(listings(spark, tables_dir))
    return numbered.select("row_no", paging.page_of(F.col("row_no")).alias("page_no"), *numbered.columns[1:])


def page_count_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.page_count(listings(spark, tables_dir))


def describe_numeric_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(listings(spark, tables_dir), "price")


def describe_numeric_approx_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of price with sketch-based quartiles for very large tables."""
    return profile.describe_numeric_approx(listings(spark, tables_dir), "price")


def describe_any_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_any(listings(spark, tables_dir), "city")


def describe_any_has_parking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_any(listings(spark, tables_dir), "has_parking")


def describe_any_listed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_any(listings(spark, tables_dir), "listed_at")


def profile_all_columns_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_all_columns(listings(spark, tables_dir))


def table_stats_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_stats(listings(spark, tables_dir))


def missing_report_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_report(listings(spark, tables_dir))


def value_counts_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(listings(spark, tables_dir), "city")


def value_counts_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(listings(spark, tables_dir), "bedrooms")


def value_counts_has_parking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(listings(spark, tables_dir), "has_parking")


def top_values_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_values(listings(spark, tables_dir), "city")


def top_values_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_values(listings(spark, tables_dir), "price")


def top_values_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_values(listings(spark, tables_dir), "seller_code")


def clean_listings_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair listings by the export plan, export as CSV to a new folder, read it back."""
    cleaned = clean_listings(spark, tables_dir)
    out = scratch_path(spark, "listings-export")
    csv_source.sink_csv(cleaned, out)
    return csv_source.read_csv(spark, out, cleaned.schema, tokens_missing=False)


def csv_round_trip_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write listings as CSV and read it back with the listings schema."""
    table = listings(spark, tables_dir)
    out = scratch_path(spark, "listings-csv")
    csv_source.sink_csv(table, out)
    return csv_source.read_csv(spark, out, table.schema, tokens_missing=False)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views by name). Floating
# predicates exclude NaN explicitly, since SQL engines treat NaN as a value.
# ---------------------------------------------------------------------------

PRICE_TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count FROM (
  SELECT price + 0.0 AS value, count(*) AS count FROM listings
  WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY 1
  ORDER BY count DESC, value LIMIT 10)
"""

CITY_TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count FROM (
  SELECT city AS value, count(*) AS count FROM listings WHERE city IS NOT NULL GROUP BY 1
  ORDER BY count DESC, value COLLATE "C" LIMIT 10)
"""

SELLER_TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count FROM (
  SELECT seller_code AS value, count(*) AS count FROM listings WHERE seller_code IS NOT NULL GROUP BY 1
  ORDER BY count DESC, value COLLATE "C" LIMIT 10)
"""

CITY_VALUE_COUNTS_SQL = "SELECT city AS value, count(*) AS count FROM listings WHERE city IS NOT NULL GROUP BY 1"

BEDROOM_VALUE_COUNTS_SQL = (
    "SELECT bedrooms AS value, count(*) AS count FROM listings WHERE bedrooms IS NOT NULL GROUP BY 1"
)

PARKING_VALUE_COUNTS_SQL = (
    "SELECT has_parking AS value, count(*) AS count FROM listings WHERE has_parking IS NOT NULL GROUP BY 1"
)

CITY_TYPE_COUNTS_SQL = """
SELECT city, property_type, count(*) AS count FROM listings
WHERE city IS NOT NULL AND property_type IS NOT NULL GROUP BY 1, 2
"""

LISTINGS_PAGE_COUNT_SQL = "SELECT CAST((count(*) + 99) // 100 AS BIGINT) AS total_pages FROM listings"

LISTINGS_TABLE_STATS_SQL = """
SELECT count(*) AS n_rows, 15 AS n_cols,
  CAST(count_if(listing_id IS NULL) + count_if(seller_code IS NULL) + count_if(city IS NULL)
     + count_if(district IS NULL) + count_if(property_type IS NULL)
     + count_if(price IS NULL OR isnan(price)) + count_if(area_m2 IS NULL OR isnan(area_m2))
     + count_if(bedrooms IS NULL) + count_if(bathrooms IS NULL) + count_if(floors IS NULL)
     + count_if(has_parking IS NULL) + count_if(is_verified IS NULL) + count_if(listed_at IS NULL)
     + count_if(updated_at IS NULL) + count_if(description IS NULL) AS BIGINT) AS n_missing
FROM listings
"""

PRICE_DROP_MISSING_SQL = "SELECT * FROM listings WHERE price IS NOT NULL AND NOT isnan(price)"

AREA_PRICE_POINTS_SQL = """
SELECT area_m2 AS x, price AS y FROM listings
WHERE area_m2 IS NOT NULL AND NOT isnan(area_m2) AND price IS NOT NULL AND NOT isnan(price)
"""

LISTINGS_NUMERIC_SQL = "SELECT listing_id, price, area_m2, bedrooms, bathrooms, floors FROM listings"

PRICE_MEAN_FILL_SQL = """
SELECT * REPLACE (CASE WHEN price IS NULL OR isnan(price)
                       THEN (SELECT avg(price) FROM listings WHERE NOT isnan(price)) ELSE price END AS price)
FROM listings
"""

BEDROOMS_MEDIAN_FILL_SQL = """
SELECT * REPLACE (coalesce(CAST(bedrooms AS DOUBLE),
                  (SELECT quantile_cont(CAST(bedrooms AS DOUBLE), 0.5) FROM listings)) AS bedrooms)
FROM listings
"""

PRICE_SUMMARY_SQL = """
WITH v AS (SELECT price AS x FROM listings WHERE price IS NOT NULL AND NOT isnan(price))
SELECT 'count' AS label, CAST(count(x) AS DOUBLE) AS value FROM v UNION ALL
SELECT 'mean', avg(x) FROM v UNION ALL
SELECT 'std', stddev_samp(x) FROM v UNION ALL
SELECT 'min', min(x) FROM v UNION ALL
SELECT '25%', quantile_cont(x, 0.25) FROM v UNION ALL
SELECT '50%', quantile_cont(x, 0.5) FROM v UNION ALL
SELECT '75%', quantile_cont(x, 0.75) FROM v UNION ALL
SELECT 'max', max(x) FROM v
"""

PRICE_BOX_BY_TYPE_SQL = """
WITH v AS (SELECT property_type AS g, price AS x FROM listings
           WHERE property_type IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS property_type, n, q1, median, q3,
       least(q1, min(CASE WHEN x >= lo THEN x END)) AS whisker_low,
       greatest(q3, max(CASE WHEN x <= hi THEN x END)) AS whisker_high,
       CAST(count_if(x < lo OR x > hi) AS BIGINT) AS n_outliers
FROM f JOIN v USING (g) GROUP BY f.g, n, q1, median, q3, lo, hi
"""

PRICE_OUTLIERS_BY_TYPE_SQL = """
WITH v AS (SELECT property_type AS g, price AS x FROM listings
           WHERE property_type IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
q AS (SELECT g, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g)
SELECT l.* FROM listings l JOIN q ON l.property_type = q.g
WHERE NOT isnan(l.price) AND (l.price < q1 - 1.5 * (q3 - q1) OR l.price > q3 + 1.5 * (q3 - q1))
"""

LISTINGS_MISSING_REPORT_SQL = """
WITH flags AS (
  SELECT count_if(listing_id IS NULL) AS listing_id, count_if(seller_code IS NULL) AS seller_code,
    count_if(city IS NULL) AS city, count_if(district IS NULL) AS district,
    count_if(property_type IS NULL) AS property_type, count_if(price IS NULL OR isnan(price)) AS price,
    count_if(area_m2 IS NULL OR isnan(area_m2)) AS area_m2, count_if(bedrooms IS NULL) AS bedrooms,
    count_if(bathrooms IS NULL) AS bathrooms, count_if(floors IS NULL) AS floors,
    count_if(has_parking IS NULL) AS has_parking, count_if(is_verified IS NULL) AS is_verified,
    count_if(listed_at IS NULL) AS listed_at, count_if(updated_at IS NULL) AS updated_at,
    count_if(description IS NULL) AS description
  FROM listings),
cols(position, column_name, is_numeric) AS (VALUES
  (0, 'listing_id', true), (1, 'seller_code', false), (2, 'city', false), (3, 'district', false),
  (4, 'property_type', false), (5, 'price', true), (6, 'area_m2', true), (7, 'bedrooms', true),
  (8, 'bathrooms', true), (9, 'floors', true), (10, 'has_parking', false), (11, 'is_verified', false),
  (12, 'listed_at', false), (13, 'updated_at', false), (14, 'description', false)),
m AS (UNPIVOT flags ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(missing AS BIGINT) AS missing, is_numeric
FROM m JOIN cols USING (column_name) WHERE missing > 0
"""

LISTINGS_DISTINCT_COUNTS_SQL = """
WITH d AS (
  SELECT count(DISTINCT listing_id) AS listing_id, count(DISTINCT seller_code) AS seller_code,
    count(DISTINCT city) AS city, count(DISTINCT district) AS district,
    count(DISTINCT property_type) AS property_type,
    count(DISTINCT CASE WHEN NOT isnan(price) THEN price + 0.0 END) AS price,
    count(DISTINCT CASE WHEN NOT isnan(area_m2) THEN area_m2 + 0.0 END) AS area_m2,
    count(DISTINCT bedrooms) AS bedrooms, count(DISTINCT bathrooms) AS bathrooms,
    count(DISTINCT floors) AS floors, count(DISTINCT has_parking) AS has_parking,
    count(DISTINCT is_verified) AS is_verified, count(DISTINCT listed_at) AS listed_at,
    count(DISTINCT updated_at) AS updated_at, count(DISTINCT description) AS description
  FROM listings),
cols(position, column_name) AS (VALUES
  (0, 'listing_id'), (1, 'seller_code'), (2, 'city'), (3, 'district'), (4, 'property_type'), (5, 'price'),
  (6, 'area_m2'), (7, 'bedrooms'), (8, 'bathrooms'), (9, 'floors'), (10, 'has_parking'),
  (11, 'is_verified'), (12, 'listed_at'), (13, 'updated_at'), (14, 'description')),
u AS (UNPIVOT d ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(n_distinct AS BIGINT) AS n_distinct
FROM u JOIN cols USING (column_name)
"""

CITY_TEXT_SUMMARY_SQL = """
WITH c AS (SELECT city, count(*) AS n FROM listings WHERE city IS NOT NULL GROUP BY city),
t AS (SELECT city AS top, n AS freq FROM c ORDER BY n DESC, city COLLATE "C" LIMIT 1)
SELECT 'count' AS label, CAST((SELECT sum(n) FROM c) AS VARCHAR) AS value UNION ALL
SELECT 'unique', CAST((SELECT count(*) FROM c) AS VARCHAR) UNION ALL
SELECT 'top', (SELECT top FROM t) UNION ALL
SELECT 'freq', CAST((SELECT freq FROM t) AS VARCHAR)
"""
