"""Landed files are listed and read by many tasks. All contents are made up."""

from pyspark.sql import functions as F

from sheetlens.sources import files


def land(spark, folder):
    bodies = spark.range(40).select(F.col("id").alias("file_id"), F.lit("a.csv").alias("file_name"), F.encode(F.col("id").cast("string"), "utf-8").alias("body"))
    return files.write_bodies(bodies, folder)


def test_listed_files_are_read_by_many_tasks(spark, workdir):
    read = files.read_bodies(land(spark, f"{workdir}/in"))
    assert read.select(F.spark_partition_id()).distinct().count() > 1
    assert {(r["file_id"], bytes(r["body"])) for r in read.collect()} == {(i, str(i).encode()) for i in range(40)}


def test_folder_is_not_walked_outside_tasks(spark, workdir, monkeypatch):
    land(spark, f"{workdir}/in")
    monkeypatch.setattr(files, "zero_length_files", None)
    found = files.list_files(spark, f"{workdir}/in", key=lambda path: F.element_at(F.split(path, "/"), -2).cast("long"))
    assert {(r["file_id"], bytes(r["body"])) for r in found.collect()} == {(i, str(i).encode()) for i in range(40)}


def test_paths_are_listed_without_reading_files(spark, workdir, monkeypatch):
    land(spark, f"{workdir}/in")
    monkeypatch.setattr(files, "_read_listed", None)
    found = files.list_paths(spark, f"{workdir}/in")
    assert found.columns == ["path"] and found.distinct().count() == 40
