"""Jobs over the air-quality logger export (``air_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import charts, cleaning, columns, correlation, profile
from .tables import load

TABLE = "air_readings"

# The repair applied before profiling the readings.
CLEAN_PLAN = {
    "pm25": "median",
    "pm10": "mean",
    "temperature_c": "mean",
    "humidity_pct": "median",
    "wind_kmh": "drop",
    "battery_pct": "mean",
    "status": "drop",
}


def air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, TABLE)


def box_stats_pm25_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.box_stats(air(spark, tables_dir), "station_code", "pm25")


def box_stats_approx_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics per station with sketch-based quartiles."""
    return charts.box_stats_approx(air(spark, tables_dir), "station_code", "pm25")


def box_outliers_pm25_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.box_outliers(air(spark, tables_dir), "station_code", "pm25")


def fill_median_air_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_median(air(spark, tables_dir), "pm25")


def handle_missing_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.handle_missing(air(spark, tables_dir), CLEAN_PLAN)


def column_roles_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.column_roles(air(spark, tables_dir))


def corr_cells_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.corr_cells(air(spark, tables_dir))


def count_by_station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.count_by(air(spark, tables_dir), "station_code", "status")


def table_stats_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_stats(air(spark, tables_dir))


def missing_report_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_report(air(spark, tables_dir))


def describe_numeric_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(air(spark, tables_dir), "pm25")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views by name).
# ---------------------------------------------------------------------------

STATION_STATUS_COUNTS_SQL = """
SELECT station_code, status, count(*) AS count FROM air_readings
WHERE station_code IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2
"""

PM25_MEDIAN_FILL_SQL = """
SELECT * REPLACE (CASE WHEN pm25 IS NULL OR isnan(pm25)
  THEN (SELECT quantile_cont(pm25, 0.5) FROM air_readings WHERE NOT isnan(pm25)) ELSE pm25 END AS pm25)
FROM air_readings
"""

PM25_BOX_BY_STATION_SQL = """
WITH v AS (SELECT station_code AS g, pm25 AS x FROM air_readings
           WHERE station_code IS NOT NULL AND pm25 IS NOT NULL AND NOT isnan(pm25)),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS station_code, n, q1, median, q3,
       least(q1, min(CASE WHEN x >= lo THEN x END)) AS whisker_low,
       greatest(q3, max(CASE WHEN x <= hi THEN x END)) AS whisker_high,
       CAST(count_if(x < lo OR x > hi) AS BIGINT) AS n_outliers
FROM f JOIN v USING (g) GROUP BY f.g, n, q1, median, q3, lo, hi
"""

PM25_SUMMARY_SQL = """
WITH v AS (SELECT pm25 AS x FROM air_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25))
SELECT 'count' AS label, CAST(count(x) AS DOUBLE) AS value FROM v UNION ALL
SELECT 'mean', avg(x) FROM v UNION ALL
SELECT 'std', stddev_samp(x) FROM v UNION ALL
SELECT 'min', min(x) FROM v UNION ALL
SELECT '25%', quantile_cont(x, 0.25) FROM v UNION ALL
SELECT '50%', quantile_cont(x, 0.5) FROM v UNION ALL
SELECT '75%', quantile_cont(x, 0.75) FROM v UNION ALL
SELECT 'max', max(x) FROM v
"""

AIR_CORR_CELLS_SQL = """
WITH v AS (SELECT CAST(reading_id AS DOUBLE) - (SELECT avg(reading_id) FROM air_readings) AS reading_id,
  CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
  CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
  CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
  CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
  CASE WHEN isnan(wind_kmh) THEN NULL ELSE wind_kmh END AS wind_kmh,
  CAST(battery_pct AS DOUBLE) AS battery_pct, CAST(firmware AS DOUBLE) AS firmware FROM air_readings),
l AS (UNPIVOT (SELECT row_number() OVER () AS _r, * FROM v) ON COLUMNS(* EXCLUDE _r) INTO NAME col VALUE x)
SELECT a.col AS col_a, b.col AS col_b,
  CASE WHEN regr_sxx(b.x, a.x) > 0 AND regr_syy(b.x, a.x) > 0
       THEN regr_sxy(b.x, a.x) / sqrt(regr_sxx(b.x, a.x) * regr_syy(b.x, a.x)) END AS corr
FROM l a JOIN l b USING (_r) GROUP BY 1, 2
"""

AIR_TABLE_STATS_SQL = """
SELECT count(*) AS n_rows, 12 AS n_cols,
  CAST(count_if(reading_id IS NULL) + count_if(station_code IS NULL) + count_if(read_at IS NULL)
     + count_if(received_at IS NULL) + count_if(pm25 IS NULL OR isnan(pm25)) + count_if(pm10 IS NULL OR isnan(pm10))
     + count_if(temperature_c IS NULL OR isnan(temperature_c))
     + count_if(humidity_pct IS NULL OR isnan(humidity_pct)) + count_if(wind_kmh IS NULL OR isnan(wind_kmh))
     + count_if(battery_pct IS NULL) + count_if(firmware IS NULL) + count_if(status IS NULL) AS BIGINT) AS n_missing
FROM air_readings
"""


def describe_continuous_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary tables of every continuous reading column of the logger export."""
    return profile.describe_continuous(air(spark, tables_dir))


def corr_bands_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile view's correlation table of the readings, rounded and banded."""
    return correlation.corr_bands(air(spark, tables_dir))

AIR_MISSING_REPORT_SQL = """
WITH flags AS (
  SELECT count_if(reading_id IS NULL) AS reading_id, count_if(station_code IS NULL) AS station_code,
    count_if(read_at IS NULL) AS read_at, count_if(received_at IS NULL) AS received_at,
    count_if(pm25 IS NULL OR isnan(pm25)) AS pm25, count_if(pm10 IS NULL OR isnan(pm10)) AS pm10,
    count_if(temperature_c IS NULL OR isnan(temperature_c)) AS temperature_c,
    count_if(humidity_pct IS NULL OR isnan(humidity_pct)) AS humidity_pct,
    count_if(wind_kmh IS NULL OR isnan(wind_kmh)) AS wind_kmh, count_if(battery_pct IS NULL) AS battery_pct,
    count_if(firmware IS NULL) AS firmware, count_if(status IS NULL) AS status
  FROM air_readings),
cols(position, column_name, is_numeric) AS (VALUES
  (0, 'reading_id', true), (1, 'station_code', false), (2, 'read_at', false), (3, 'received_at', false),
  (4, 'pm25', true), (5, 'pm10', true), (6, 'temperature_c', true), (7, 'humidity_pct', true),
  (8, 'wind_kmh', true), (9, 'battery_pct', true), (10, 'firmware', true), (11, 'status', false)),
m AS (UNPIVOT flags ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(missing AS BIGINT) AS missing, is_numeric
FROM m JOIN cols USING (column_name) WHERE missing > 0
"""

AIR_COLUMN_ROLES_SQL = """
WITH d AS (
  SELECT count(DISTINCT reading_id) AS reading_id, count(DISTINCT station_code) AS station_code,
    count(DISTINCT read_at) AS read_at, count(DISTINCT received_at) AS received_at,
    count(DISTINCT CASE WHEN NOT isnan(pm25) THEN pm25 + 0.0 END) AS pm25,
    count(DISTINCT CASE WHEN NOT isnan(pm10) THEN pm10 + 0.0 END) AS pm10,
    count(DISTINCT CASE WHEN NOT isnan(temperature_c) THEN temperature_c + 0.0 END) AS temperature_c,
    count(DISTINCT CASE WHEN NOT isnan(humidity_pct) THEN humidity_pct + 0.0 END) AS humidity_pct,
    count(DISTINCT CASE WHEN NOT isnan(wind_kmh) THEN wind_kmh + 0.0 END) AS wind_kmh,
    count(DISTINCT battery_pct) AS battery_pct, count(DISTINCT firmware) AS firmware,
    count(DISTINCT status) AS status
  FROM air_readings),
cols(position, column_name, kind) AS (VALUES
  (0, 'reading_id', 'n'), (1, 'station_code', 't'), (2, 'read_at', 'o'), (3, 'received_at', 'o'),
  (4, 'pm25', 'n'), (5, 'pm10', 'n'), (6, 'temperature_c', 'n'), (7, 'humidity_pct', 'n'),
  (8, 'wind_kmh', 'n'), (9, 'battery_pct', 'n'), (10, 'firmware', 'n'), (11, 'status', 't')),
u AS (UNPIVOT d ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(n_distinct AS BIGINT) AS n_distinct,
  CASE kind WHEN 'n' THEN (CASE WHEN n_distinct > 10 THEN 'continuous' ELSE 'coded' END)
            WHEN 't' THEN 'categorical' ELSE 'other' END AS role
FROM u JOIN cols USING (column_name)
"""
