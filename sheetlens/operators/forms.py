"""Submitted cleaning forms, applied to the uploaded files that they target.

A form's fields named ``strategy_<column>`` say how each column's gaps are repaired. Forms
of one file run one after another, each on the file as the previous one left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import uploads as up
from . import filewise

STRATEGY_FIELD = "strategy_"


def request_plans(requests: DataFrame) -> DataFrame:
    """Per request and column: ``file_id, request_id, column_name, strategy``.

    When a field name repeats, its first field wins. Values are kept exactly (case and
    spaces matter).
    """
    fields = requests.select("file_id", "request_id", F.posexplode("fields").alias("_pos", "_f"))
    named = fields.where(F.col("_f.name").startswith(STRATEGY_FIELD)).select(
        "file_id",
        "request_id",
        "_pos",
        F.substring(F.col("_f.name"), len(STRATEGY_FIELD) + 1, 1 << 30).alias("column_name"),
        F.col("_f.value").alias("strategy"),
    )
    return named.groupBy("file_id", "request_id", "column_name").agg(F.min_by("strategy", "_pos").alias("strategy"))


def replay_forms(files: DataFrame, requests: DataFrame, log: bool = False) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Apply every form in time order to its file.

    ``files`` holds ``file_id, file_name, body``; ``requests`` holds ``request_id, file_id,
    requested_at, fields``. Round r applies each file's r-th request (by ``requested_at``,
    then ``request_id``), writes the cleaned files in their own format, and parses them again
    for the next round, as a rewrite followed by a fresh read would. A file takes part until
    its last request. Forms for files that do not exist or do not load do nothing.

    Returns ``file_id, n_requests``; the final ``file_id, file_name, body`` of the loaded
    files targeted at least once; and, with ``log``, what each request did to each column
    with gaps (:func:`filewise.repair_effects`, with its ``request_id``).
    """
    files = files.select("file_id", "file_name", "body")
    cells = up.read_sheets(files.join(requests.select("file_id").distinct(), on="file_id", how="left_semi"))
    reqs = requests.join(filewise.loaded(cells).select("file_id"), on="file_id", how="left_semi")
    order = Window.partitionBy("file_id").orderBy("requested_at", "request_id")
    reqs = materialize(reqs.withColumn("_seq", F.row_number().over(order)), "replay-requests")
    counts = reqs.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_requests"))
    plans = request_plans(reqs).join(reqs.select("request_id", "_seq"), on="request_id")
    waiting = files.join(counts, on="file_id")
    done, effects = waiting.limit(0), None
    for r in range(1, (counts.agg(F.max("n_requests")).first()[0] or 0) + 1):
        if r > 1:  # the first round's files are parsed above
            cells = up.read_sheets(waiting)
        round_plans = plans.where(F.col("_seq") == r).select("file_id", "column_name", "strategy")
        repairs = filewise.plan_repairs(cells, up.infer_types(cells), round_plans)
        rewritten = materialize(up.write_sheets(filewise.apply_repairs(repairs)).join(counts, on="file_id"), f"replay-round-{r}")
        if log:
            asked = reqs.where(F.col("_seq") == r).select("request_id", "file_id")
            found = materialize(asked.join(filewise.repair_effects(repairs), on="file_id"), f"replay-effects-{r}")
            effects = found if effects is None else effects.unionByName(found)
        done = done.unionByName(rewritten.where(F.col("n_requests") == r))
        waiting = rewritten.where(F.col("n_requests") > r)
    if log and effects is None:
        empty = f"request_id long, {filewise.EFFECTS_SCHEMA}"
        effects = files.sparkSession.createDataFrame([], empty)
    return counts, done.drop("n_requests"), effects
