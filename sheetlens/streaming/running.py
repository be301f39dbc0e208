"""Keeping profile results current while rows arrive.

A profile aggregate (table size, missing counts, value counts, two-way
counts) is a streaming aggregation whose running state Spark keeps in the
checkpoint folder, so a stopped job restarts where it stopped: the file
source's log never hands a file to two batches, and the state store never
loses or double-counts a committed batch. Each micro-batch publishes the
complete current result as a new ``epoch=<batch id>`` folder; a replayed
batch rewrites its own folder, so publishing is idempotent. Readers take
the newest epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import is_numeric, missing


def table_stats_state(stream: DataFrame) -> DataFrame:
    """Running ``n_rows`` and per-column missing counts ``_m0, _m1, ...``."""
    return stream.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(missing(stream, n)).alias(f"_m{i}") for i, n in enumerate(stream.columns)],
    )


def table_stats_view(columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Shape the running state into ``n_rows, n_cols, n_missing``."""

    def shape(state: DataFrame) -> DataFrame:
        total = reduce(lambda a, b: a + b, [F.col(f"_m{i}") for i in range(len(columns))]) if columns else F.lit(0)
        return state.select(
            F.col("n_rows").cast("long"),
            F.lit(len(columns)).cast("long").alias("n_cols"),
            total.cast("long").alias("n_missing"),
        )

    return shape


def missing_report_view(schema_fields) -> Callable[[DataFrame], DataFrame]:
    """Shape the running state into the missing report (columns with gaps so far)."""

    def shape(state: DataFrame) -> DataFrame:
        entries = [
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.col(f"_m{i}").cast("long").alias("missing"),
                F.lit(is_numeric(f.dataType)).alias("is_numeric"),
            )
            for i, f in enumerate(schema_fields)
        ]
        return state.select(F.inline(F.array(*entries))).where(F.col("missing") > 0)

    return shape


def count_by_state(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Running row counts per observed combination of ``keys`` (all present)."""
    cond = reduce(lambda a, b: a & b, [~missing(stream, k) for k in keys])
    return stream.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def top_k_view(key: str, k: int = 10) -> Callable[[DataFrame], DataFrame]:
    """Shape running value counts into the ``k`` most frequent: ``rank, value, count``."""

    def shape(state: DataFrame) -> DataFrame:
        from ..operators.profile import rank_top_k

        return rank_top_k(state, key, k)

    return shape


def publish(
    state: DataFrame,
    out_dir: str,
    checkpoint: str,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the running aggregate ``state``, publishing ``shape(state)`` per micro-batch.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped. Restarting with the same
    ``checkpoint`` resumes from the last committed batch.
    """
    out_dir = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch:012d}")

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published result under ``out_dir``."""
    published = spark.read.parquet(out_dir)
    newest = published.agg(F.max("epoch")).first()[0]
    return published.where(F.col("epoch") == newest).drop("epoch")
