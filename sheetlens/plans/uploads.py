"""Jobs over the uploaded files (``uploads``) and submitted cleaning forms.

Each upload is one file: its name, with the extension that picks the reader,
and its bytes. The jobs parse every file with its own header and types and
report per file what the browse, profile and chart views show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filewise, forms
from ..session import scratch_path
from ..sources import files as file_io
from ..sources import landing
from ..sources import uploads as up
from .tables import load

TABLE = "uploads"


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, TABLE)


def upload_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table of every upload, parsed once and materialised."""
    return up.read_sheets(uploads(spark, tables_dir))


def _parent_folder_id(path):
    return F.element_at(F.split(path, "/"), -2).cast("long")


def landed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every upload into a new landing folder, then read the folder back.

    Files land as ``<folder>/<file_id>/<file_name>``, so repeated names stay
    apart and the folder name gives the file id back. The names join the list of paths,
    so that no body is moved once it is read.
    """
    folder = scratch_path(spark, "landing")
    file_io.write_bodies(uploads(spark, tables_dir), folder)
    listed = file_io.list_paths(spark, folder).select(_parent_folder_id(F.col("path")).alias("file_id"), "path")
    listed = listed.join(uploads(spark, tables_dir).select("file_id", "file_name"), on="file_id")
    return up.read_sheets(file_io.read_bodies(listed), deal_out=False)


def browse_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, missing cells and pages of every upload that loads."""
    return filewise.browse_summary(landed_cells(spark, tables_dir))


def upload_missing_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = upload_cells(spark, tables_dir)
    return filewise.missing_info(cells, up.infer_types(cells))


def _typed(spark: SparkSession, tables_dir: str):
    cells = upload_cells(spark, tables_dir)
    types = up.infer_types(cells)
    return cells, types, up.typed_cells(cells, types)


def upload_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, types, typed = _typed(spark, tables_dir)
    return filewise.column_roles(typed, types).drop("n_distinct")


def upload_top_values_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default bar chart: top ten values of each upload's third column."""
    _, _, typed = _typed(spark, tables_dir)
    return filewise.top_values_at(typed, position=2)


def upload_describe_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default summary table: each upload's first continuous column."""
    _, types, typed = _typed(spark, tables_dir)
    return filewise.describe_first_continuous(typed, filewise.column_roles(typed, types))


def upload_corr_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, types, typed = _typed(spark, tables_dir)
    return filewise.corr_view(typed, types)


def corr_cells_uploads_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unrounded correlations of every upload that has two numeric columns."""
    _, types, typed = _typed(spark, tables_dir)
    several = types.where(F.col("data_type").isin(*up.NUMERIC_TYPES)).groupBy("file_id").count().where("count >= 2")
    return filewise.corr_cells(typed, types).join(several, on="file_id", how="left_semi")


def upload_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 data rows of every loaded upload, cell by cell."""
    cells = up.data_cells(upload_cells(spark, tables_dir))
    return cells.where(F.col("row_no") <= filewise.PAGE_SIZE).select(
        "file_id", "row_no", "position", "column_name", "value"
    )


def scan_csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV upload's cells as the reader sees them."""
    cells = upload_cells(spark, tables_dir)
    csv_files = up.header(cells).where(F.col("format") == "csv").select("file_id").distinct()
    return up.data_cells(cells).join(csv_files, on="file_id", how="left_semi").select(
        "file_id", "row_no", "position", "column_name", "value"
    )


def scan_excel_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every xlsx upload's first-sheet cells."""
    cells = upload_cells(spark, tables_dir)
    books = up.header(cells).where(F.col("format") == "xlsx").select("file_id").distinct()
    return up.data_cells(cells).join(books, on="file_id", how="left_semi").select(
        "file_id", "row_no", "position", "column_name", "value"
    )


def infer_types_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CSV upload's column types."""
    types = up.infer_types(upload_cells(spark, tables_dir))
    return types.where(F.col("format") == "csv").select("file_id", "position", "column_name", "data_type")


def scan_folder_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploads a landing-folder scan refuses, with the reason."""
    st = up.file_status(upload_cells(spark, tables_dir))
    return st.where(F.col("status") == up.REJECTED).select("file_id", "file_name", "reason")


def view_escaped_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV uploads read as Latin-1 with backslash escapes decoded, cell by cell."""
    files = uploads(spark, tables_dir).where(F.col("file_name").endswith(".csv"))
    cells = up.read_sheets(files, mode="escaped")
    return up.data_cells(cells).select("file_id", "row_no", "position", "column_name", "value")


def ingest_landing_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every upload in a folder, ingest the folder, and report each file's outcome.

    The combined table of loaded rows and the rejects list are written under
    a new output folder; the result is the per-file report.
    """
    return landing.write_ingest(landed_cells(spark, tables_dir), scratch_path(spark, "ingest"))


def combine_uploads_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows of every loaded upload as one typed table, and list its columns."""
    return landing.write_combined(upload_cells(spark, tables_dir), scratch_path(spark, "combined-uploads"))


def replay(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Apply every cleaning form, in time order, to the upload it targets.

    Landing files are never touched; the final files are written to a new folder. Returns
    ``file_id, n_requests`` and the final ``file_id, file_name, body`` of the loaded files
    targeted at least once.
    """
    requests = load(spark, tables_dir, "cleaning_requests")
    counts, done, _ = forms.replay_forms(uploads(spark, tables_dir), requests)
    file_io.write_bodies(done, scratch_path(spark, "cleaned-files"))
    return counts, done


def audit_cleaning_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every submitted form did to each column with gaps: rows removed, cells filled and the value written."""
    requests = load(spark, tables_dir, "cleaning_requests")
    _, _, effects = forms.replay_forms(uploads(spark, tables_dir), requests, log=True)
    return effects.select("request_id", *[name for name in effects.columns if name != "request_id"])


def replay_cleaning_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shape of every file after all its cleaning forms: ``file_id, n_requests, n_rows, n_cols, n_missing``."""
    counts, files = replay(spark, tables_dir)
    final = filewise.browse_summary(up.read_sheets(files))
    return counts.join(final, on="file_id").select(
        "file_id", F.col("n_requests").cast("long"), "n_rows", "n_cols", "n_missing"
    )


def replay_cleaning_requests_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells of every file after all its cleaning forms, with the types found on reopening it."""
    _, files = replay(spark, tables_dir)
    cells = up.read_sheets(files)
    typed = up.typed_cells(cells, up.infer_types(cells))
    value = F.when(F.col("data_type") == "boolean", F.lower("value")).when(~F.col("data_type").isin(*up.NUMERIC_TYPES), F.col("value"))
    return typed.select("file_id", "row_no", "position", "column_name", value.alias("value"), F.col("num").alias("number"))
