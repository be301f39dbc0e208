"""Ingesting a landing folder as a stream of newly arrived files.

The stream follows either a manifest, to which writers add each file once it
is complete (:func:`ingest_finished`), or the folder itself (:func:`ingest_stream`).
The folder shows a file as soon as it exists, so there writers must move
finished files into place: one that is still empty counts as an empty file.

The source's log in the checkpoint folder records what each
micro-batch took, so a stopped job resumes with exactly the files it has not
yet ingested: none is read twice and none is skipped. Each micro-batch
parses its files, appends their cells to the ``rows`` table and their
status (loaded, or the refusal reason) to the ``report`` table, both under
an ``epoch=<batch id>`` folder that a replayed batch rewrites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.files import BINARY_FILE_SCHEMA, empty_files_frame, original_name, read_bodies, zero_length_files
from ..sources.landing import ingest_report
from ..sources.uploads import data_cells, read_sheets


def ingest_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint: str,
    key: Callable[[Column], Column] | None = None,
    available_now: bool = True,
    files_per_batch: int = 100,
) -> StreamingQuery:
    """Start ingesting files that land under ``folder`` into ``out_dir``.

    ``key`` maps a file's path to its long id (default: a hash of the path).
    """
    out_dir = out_dir.rstrip("/")
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )

    def ingest_batch(batch: DataFrame, epoch: int) -> None:
        # Empty files never reach a micro-batch as rows; report each one once,
        # in the first batch that runs after it landed.
        empty = zero_length_files(folder)
        if empty:
            extra = empty_files_frame(spark, empty)
            path_id = key(F.col("path")) if key is not None else F.xxhash64(F.col("path"))
            earlier = _reported_before(spark, out_dir, epoch)
            if earlier is not None:
                extra = extra.withColumn("_id", path_id).join(earlier, on="_id", how="left_anti").drop("_id")
            batch = batch.unionByName(extra)
        path = F.col("path")
        file_id = key(path) if key is not None else F.xxhash64(path)
        files = batch.select(
            file_id.alias("file_id"),
            original_name(path).alias("file_name"),
            F.col("content").alias("body"),
        )
        _ingest(files, out_dir, epoch)

    return _start(arrivals, ingest_batch, checkpoint, available_now)


def ingest_finished(
    spark: SparkSession, manifest: str, out_dir: str, checkpoint: str, available_now: bool = True, parts_per_batch: int = 100
) -> StreamingQuery:
    """Start ingesting the files that a manifest lists into ``out_dir``.

    ``manifest`` is a folder (or a pattern of folders) of Parquet files with ``file_id,
    file_name, path``, as :func:`sheetlens.sources.files.write_bodies` writes them after the
    files themselves. The landing folder is never listed, and empty files are reported like
    any other. A file listed again is left as it was first ingested.
    """
    out_dir = out_dir.rstrip("/")
    arrivals = (
        spark.readStream.schema("file_id long, file_name string, path string")
        .option("maxFilesPerTrigger", parts_per_batch)
        .parquet(manifest)
    )

    def ingest_batch(batch: DataFrame, epoch: int) -> None:
        new = batch.dropDuplicates(["file_id"])
        earlier = _reported_before(spark, out_dir, epoch)
        if earlier is not None:
            new = new.join(earlier, on=new["file_id"] == earlier["_id"], how="left_anti")
        _ingest(read_bodies(new), out_dir, epoch)

    return _start(arrivals, ingest_batch, checkpoint, available_now)


def _ingest(files: DataFrame, out_dir: str, epoch: int) -> None:
    """Append the rows and the status of one batch of files, replacing what an earlier try of it wrote."""
    cells = read_sheets(files, deal_out=False)  # a file is read only once
    rows = data_cells(cells).select("file_id", "row_no", "position", "column_name", "value")
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows/epoch={epoch:012d}")
    ingest_report(cells).write.mode("overwrite").parquet(f"{out_dir}/report/epoch={epoch:012d}")


def _start(arrivals: DataFrame, batch_job: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = arrivals.writeStream.foreachBatch(batch_job).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _reported_before(spark: SparkSession, out_dir: str, epoch: int):
    """File ids reported by batches before ``epoch``, or None if there are none."""
    from ..sources.files import filesystem

    filesys, base = filesystem(f"{out_dir}/report")
    from pyarrow import fs as pafs

    if filesys.get_file_info(base).type == pafs.FileType.NotFound:
        return None
    done = spark.read.parquet(f"{out_dir}/report")
    return done.where(F.col("epoch") < epoch).select(F.col("file_id").alias("_id"))


def ingested_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every ingested file's status so far."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/report").drop("epoch")


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every ingested file's cells so far."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/rows").drop("epoch")
