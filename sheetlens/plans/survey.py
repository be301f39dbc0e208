"""Jobs over the exported survey sheet (``survey_answers``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import charts, cleaning, columns, correlation, paging, profile
from ..session import scratch_path
from ..sources import opened, xlsx
from .tables import load

TABLE = "survey_answers"

# A cleaning plan where drops change the statistics of later columns; 'Drop'
# is not a strategy, and median on a boolean does nothing.
CLEAN_PLAN = {
    "region": "Drop",
    "age": "median",
    "gender": "drop",
    "q1": "mean",
    "q2": "median",
    "q3": "drop",
    "wait_time_min": "mean",
    "income_monthly": "median",
    "satisfaction_score": "drop",
    "unnamed_20": "mean",
    "recommend": "median",
}


def survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, TABLE)


def cleaned_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.handle_missing(survey(spark, tables_dir), CLEAN_PLAN)


def handle_missing_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_survey(spark, tables_dir)


def clean_then_missing_report_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps left after the cleaning plan."""
    return profile.missing_report(cleaned_survey(spark, tables_dir))


def clean_then_corr_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded correlations after the cleaning plan."""
    return correlation.corr_cells(cleaned_survey(spark, tables_dir), min_columns=1)


def select_numeric_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.select_numeric(survey(spark, tables_dir))


def column_roles_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.column_roles(survey(spark, tables_dir))


def distinct_counts_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.distinct_counts(survey(spark, tables_dir))


def corr_matrix_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.corr_matrix(survey(spark, tables_dir))


def corr_bands_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.corr_bands(survey(spark, tables_dir))


def count_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.count_by(survey(spark, tables_dir), "region")


def page_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 of the sheet in response_id order."""
    return paging.page(survey(spark, tables_dir), ["response_id"], number=3)


def table_stats_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_stats(survey(spark, tables_dir))


def missing_report_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_report(survey(spark, tables_dir))


def describe_numeric_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(survey(spark, tables_dir), "income_monthly")


def describe_continuous_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_continuous(survey(spark, tables_dir))


def top_values_all_columns_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_values_all_columns(survey(spark, tables_dir))


def export_survey_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the sheet as xlsx workbooks split at the sheet limit, and read them back."""
    table = survey(spark, tables_dir)
    out = scratch_path(spark, "survey-xlsx")
    xlsx.sink_excel(table, out)
    return xlsx.scan_excel(spark, out, table.schema, tokens_missing=False)


def clean_survey_reopen_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the cleaned sheet as workbooks and describe the columns found on reopening them."""
    out = scratch_path(spark, "cleaned-survey-xlsx")
    xlsx.sink_excel(cleaned_survey(spark, tables_dir), out)
    found = opened.workbook_columns(opened.summarise_workbooks(spark, out))
    return found.select("position", "column_name", "kind", "role", "missing", "present")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views by name).
# ---------------------------------------------------------------------------

SURVEY_PAGE_THREE_SQL = "SELECT * FROM survey_answers ORDER BY response_id LIMIT 100 OFFSET 200"

REGION_COUNTS_SQL = "SELECT region, count(*) AS count FROM survey_answers WHERE region IS NOT NULL GROUP BY 1"

INCOME_SUMMARY_SQL = """
WITH v AS (SELECT income_monthly AS x FROM survey_answers
           WHERE income_monthly IS NOT NULL AND NOT isnan(income_monthly))
SELECT 'count' AS label, CAST(count(x) AS DOUBLE) AS value FROM v UNION ALL
SELECT 'mean', avg(x) FROM v UNION ALL
SELECT 'std', stddev_samp(x) FROM v UNION ALL
SELECT 'min', min(x) FROM v UNION ALL
SELECT '25%', quantile_cont(x, 0.25) FROM v UNION ALL
SELECT '50%', quantile_cont(x, 0.5) FROM v UNION ALL
SELECT '75%', quantile_cont(x, 0.75) FROM v UNION ALL
SELECT 'max', max(x) FROM v
"""

CLEANED_SURVEY_SQL = """
WITH s AS (
  SELECT
    (SELECT quantile_cont(CAST(age AS DOUBLE), 0.5) FROM survey_answers) AS age_fill,
    (SELECT avg(q1) FROM survey_answers WHERE gender IS NOT NULL) AS q1_fill,
    (SELECT quantile_cont(CAST(q2 AS DOUBLE), 0.5) FROM survey_answers WHERE gender IS NOT NULL) AS q2_fill,
    (SELECT avg(wait_time_min) FROM survey_answers
      WHERE gender IS NOT NULL AND q3 IS NOT NULL AND NOT isnan(wait_time_min)) AS wait_fill,
    (SELECT quantile_cont(income_monthly, 0.5) FROM survey_answers
      WHERE gender IS NOT NULL AND q3 IS NOT NULL AND NOT isnan(income_monthly)) AS income_fill,
    (SELECT avg(unnamed_20) FROM survey_answers
      WHERE gender IS NOT NULL AND q3 IS NOT NULL AND satisfaction_score IS NOT NULL
        AND NOT isnan(satisfaction_score) AND NOT isnan(unnamed_20)) AS unnamed_fill)
SELECT response_id, submitted_at, region,
  coalesce(CAST(age AS DOUBLE), age_fill) AS age, gender,
  coalesce(CAST(q1 AS DOUBLE), q1_fill) AS q1, coalesce(CAST(q2 AS DOUBLE), q2_fill) AS q2,
  q3, q4, q5, q6, q7, q8, q9, q10, q11, q12,
  CASE WHEN wait_time_min IS NULL OR isnan(wait_time_min) THEN wait_fill ELSE wait_time_min END AS wait_time_min,
  CASE WHEN income_monthly IS NULL OR isnan(income_monthly) THEN income_fill ELSE income_monthly END AS income_monthly,
  satisfaction_score,
  CASE WHEN unnamed_20 IS NULL OR isnan(unnamed_20) THEN unnamed_fill ELSE unnamed_20 END AS unnamed_20,
  recommend, form_version, comment
FROM survey_answers, s
WHERE gender IS NOT NULL AND q3 IS NOT NULL AND satisfaction_score IS NOT NULL AND NOT isnan(satisfaction_score)
"""


def box_stats_wait_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of waiting time per region, spellings kept apart."""
    return charts.box_stats(survey(spark, tables_dir), "region", "wait_time_min")


WAIT_BOX_BY_REGION_SQL = """
WITH v AS (SELECT region AS g, wait_time_min AS x FROM survey_answers
           WHERE region IS NOT NULL AND wait_time_min IS NOT NULL AND NOT isnan(wait_time_min)),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS region, n, q1, median, q3,
       least(q1, min(CASE WHEN x >= lo THEN x END)) AS whisker_low,
       greatest(q3, max(CASE WHEN x <= hi THEN x END)) AS whisker_high,
       CAST(count_if(x < lo OR x > hi) AS BIGINT) AS n_outliers
FROM f JOIN v USING (g) GROUP BY f.g, n, q1, median, q3, lo, hi
"""

SURVEY_NUMERIC_SQL = """
SELECT response_id, age, q1, q2, q3, q4, q5, q6, q7, q8, q9, q10, q11, q12,
  wait_time_min, income_monthly, satisfaction_score, unnamed_20, form_version
FROM survey_answers
"""
