"""The browse view of every upload, kept current while files and cleaning forms arrive.

Files and forms are two streams, and either may run ahead of the other. Each micro-batch
therefore only adds its arrivals to a log, and then works out anew every file that they
touch: from the bytes as uploaded, through all its forms so far in time order. The outcome
depends on what has arrived and not on the order of arrival, and a batch that is repeated
after a stop replaces its own output. So no file or form is lost or counted twice.

The log is split into buckets of file ids; a batch reads only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import filewise, forms
from ..session import materialize
from ..sources import uploads as up

BUCKETS = 64

_FILE = ("file_name", "uploaded_at", "body")
_FORM = ("request_id", "requested_at", "fields")
VIEW = ("file_id", "n_requests", "n_rows", "n_cols", "n_missing", "total_pages")


def browse_states(files: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The browse view of every loaded file after its forms, and the cleaned files themselves.

    A form counts if its file was there: ``requested_at`` is not before ``uploaded_at``.
    """
    there = requests.join(files.select("file_id", "uploaded_at"), on="file_id")
    counting = there.where(F.col("requested_at") >= F.col("uploaded_at")).drop("uploaded_at")
    counts, cleaned, _ = forms.replay_forms(files, counting)
    untouched = files.select("file_id", "file_name", "body").join(counts, on="file_id", how="left_anti")
    states = filewise.browse_summary(up.read_sheets(untouched.unionByName(cleaned)))
    view = states.join(counts, on="file_id", how="left")
    view = view.withColumn("n_requests", F.coalesce("n_requests", F.lit(0)).cast("long"))
    return view.select(*VIEW), cleaned


def serve_uploads(
    files: DataFrame, requests: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start serving the streams ``files`` and ``requests`` into ``out_dir``.

    ``files`` holds ``file_id, file_name, uploaded_at, body``; ``requests`` holds
    ``request_id, file_id, requested_at, fields``. See :func:`served_view` for the result;
    every cleaned file is kept in its own format (:func:`served_files`).
    """
    out_dir = out_dir.rstrip("/")
    arrivals = files.select("file_id", *_FILE).unionByName(requests.select("file_id", *_FORM), allowMissingColumns=True)
    bucketed = arrivals.where(F.col("file_id").isNotNull()).withColumn(
        "bucket", F.pmod(F.xxhash64("file_id"), F.lit(BUCKETS)).cast("int")
    )

    def serve_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        this = f"epoch={epoch:012d}"
        batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{out_dir}/arrivals/{this}")
        arrived = spark.read.schema(batch.schema).parquet(f"{out_dir}/arrivals/{this}")
        buckets = [r[0] for r in arrived.select("bucket").distinct().collect()]
        log = spark.read.schema(batch.schema).option("basePath", f"{out_dir}/arrivals").parquet(f"{out_dir}/arrivals")
        log = log.where(F.col("bucket").isin(buckets) & (F.col("epoch") <= epoch))
        touched = log.join(arrived.select("file_id").distinct(), on="file_id", how="left_semi")
        known = materialize(touched.drop("bucket", "epoch"), "touched-uploads")
        view, cleaned = browse_states(
            known.where(F.col("uploaded_at").isNotNull()).select("file_id", *_FILE),
            known.where(F.col("request_id").isNotNull()).select("file_id", *_FORM),
        )
        cleaned.write.mode("overwrite").parquet(f"{out_dir}/files/{this}")
        view.write.mode("overwrite").parquet(f"{out_dir}/view/{this}")

    writer = bucketed.writeStream.foreachBatch(serve_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's row of the last batch that touched it."""
    newest = Window.partitionBy("file_id").orderBy(F.desc("epoch"))
    rows = spark.read.parquet(folder).withColumn("_age", F.row_number().over(newest))
    return rows.where("_age = 1").drop("_age", "epoch")


def served_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per loaded file, as it is now: ``file_id, n_requests, n_rows, n_cols, n_missing, total_pages``."""
    return _latest(spark, f"{out_dir.rstrip('/')}/view")


def served_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every cleaned file in its own format: ``file_id, file_name, body``."""
    return _latest(spark, f"{out_dir.rstrip('/')}/files")
