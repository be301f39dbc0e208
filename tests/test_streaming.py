import os

from pyspark.sql import functions as F

from sheetlens.operators import charts, profile
from sheetlens.streaming import landing, running


def test_restart_neither_loses_nor_repeats(spark, workdir):
    rows = [(i, f"s{i % 3}", None if i % 4 == 0 else float(i), "ok" if i % 5 else None) for i in range(40)]
    table = spark.createDataFrame(rows, "id long, station string, v double, status string")
    arrivals, out, ckpt = (os.path.join(workdir, d) for d in ("arrivals", "out", "ckpt"))
    for k in range(4):
        table.where((F.col("id") % 4) == k).write.parquet(f"{arrivals}/chunk-{k}")
        stream = spark.readStream.schema(table.schema).parquet(f"{arrivals}/chunk-*")
        running.publish(running.table_stats_state(stream), out, ckpt, running.table_stats_view(stream.columns)).awaitTermination()
    assert running.latest(spark, out).first().asDict() == profile.table_stats(table).first().asDict()

    out2, ckpt2 = os.path.join(workdir, "out2"), os.path.join(workdir, "ckpt2")
    for _ in range(2):
        stream = spark.readStream.schema(table.schema).parquet(f"{arrivals}/chunk-*")
        running.publish(running.count_by_state(stream, ["station", "status"]), out2, ckpt2).awaitTermination()
    got = sorted(running.latest(spark, out2).collect())
    assert got == sorted(charts.count_by(table, "station", "status").collect())


def test_a_file_filled_late_is_loaded_once(spark, workdir):
    landing_dir, manifest, out = (os.path.join(workdir, d) for d in ("landing", "manifest", "ingested"))

    def run(part, *listed):
        rows = [(i, name, os.path.join(landing_dir, name)) for i, name in listed]
        spark.createDataFrame(rows, "file_id long, file_name string, path string").write.parquet(f"{manifest}/part-{part}")
        landing.ingest_finished(spark, f"{manifest}/part-*", out, os.path.join(workdir, "state")).awaitTermination()

    def write(name, text):
        os.makedirs(landing_dir, exist_ok=True)
        with open(os.path.join(landing_dir, name), "w") as f:
            f.write(text)

    write("late.csv", "")  # its writer has only created it so far
    write("empty.csv", "")
    write("done.csv", "x\n1\n")
    run(0, (1, "done.csv"), (2, "empty.csv"))
    write("late.csv", "x\n5\n6\n")
    run(1, (3, "late.csv"))
    run(2, (3, "late.csv"), (1, "done.csv"))
    report = landing.ingested_report(spark, out).select("file_id", "status", "reason", "n_rows").collect()
    assert sorted(map(tuple, report)) == [(1, "loaded", None, 1), (2, "rejected", "empty_file", None), (3, "loaded", None, 2)]
    cells = landing.ingested_rows(spark, out).select("file_id", "value").collect()
    assert sorted(map(tuple, cells)) == [(1, "1"), (3, "5"), (3, "6")]
