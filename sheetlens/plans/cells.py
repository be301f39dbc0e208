"""Jobs over listing rows as a CSV reader yields them (``listing_cells``).

Every cell is text; gaps are missing-value tokens rather than NULL. These
jobs apply the reader's rules over the whole table: which cells are missing,
which type each column takes, and the typed table it hands on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile
from ..sources import csv as csv_source
from .tables import load

TABLE = "listing_cells"


def listing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, TABLE)


def null_tokens_listing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_source.null_tokens(listing_cells(spark, tables_dir))


def infer_types_listing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_source.infer_types(listing_cells(spark, tables_dir))


def infer_types_apply_listing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_source.apply_types(listing_cells(spark, tables_dir))


def token_missing_report_listing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, the cells that are missing-value tokens."""
    report = profile.missing_report(csv_source.null_tokens(listing_cells(spark, tables_dir)))
    return report.select("position", "column_name", "missing")


# Reference SQL (DuckDB): the missing-value tokens of every text column.
LISTING_CELLS_TOKEN_COUNTS_SQL = """
WITH t AS (SELECT * FROM (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
  ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'),
  ('nan'), ('null')) AS tokens(tok)),
l AS (UNPIVOT (SELECT * EXCLUDE (line_no) FROM listing_cells) ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT CAST(CASE column_name WHEN 'source_file' THEN 1 WHEN 'seller' THEN 2 WHEN 'city' THEN 3
  WHEN 'area' THEN 4 WHEN 'price' THEN 5 WHEN 'bedrooms' THEN 6 WHEN 'parking' THEN 7
  WHEN 'listed_on' THEN 8 WHEN 'note' THEN 9 END AS INTEGER) AS position,
  column_name, CAST(count(*) AS BIGINT) AS missing
FROM l JOIN t ON l.v = t.tok GROUP BY column_name
"""

LISTING_CELLS_NULLED_SQL = """
SELECT line_no,
  CASE WHEN source_file IN ({t}) THEN NULL ELSE source_file END AS source_file,
  CASE WHEN seller IN ({t}) THEN NULL ELSE seller END AS seller,
  CASE WHEN city IN ({t}) THEN NULL ELSE city END AS city,
  CASE WHEN area IN ({t}) THEN NULL ELSE area END AS area,
  CASE WHEN price IN ({t}) THEN NULL ELSE price END AS price,
  CASE WHEN bedrooms IN ({t}) THEN NULL ELSE bedrooms END AS bedrooms,
  CASE WHEN parking IN ({t}) THEN NULL ELSE parking END AS parking,
  CASE WHEN listed_on IN ({t}) THEN NULL ELSE listed_on END AS listed_on,
  CASE WHEN note IN ({t}) THEN NULL ELSE note END AS note
FROM listing_cells
""".replace(
    "{t}",
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'",
)


def column_roles_listing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart view's column roles of listing_cells once the reader has typed it."""
    from ..operators import columns

    return columns.column_roles(csv_source.apply_types(listing_cells(spark, tables_dir)))
