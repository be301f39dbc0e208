"""The live browse view: restarts and the order of arrival leave no trace."""

from datetime import datetime

import pytest

from sheetlens.streaming import browsing

FILES = "file_id long, file_name string, uploaded_at timestamp, body binary"
FORMS = "request_id long, file_id long, requested_at timestamp, fields array<struct<name string, value string>>"


def day(n):
    return datetime(2024, 1, n)


# Uploads and forms made up for this test.
UPLOADS = [
    (1, "a.csv", day(2), bytearray(b"x,y\n1,\n3,b\n,c\n")),
    (2, "b.CSV", day(5), bytearray(b"x\n")),
    (3, "c.txt", day(1), bytearray(b"x\n1\n")),
]
REQUESTS = [
    (10, 1, day(1), [("strategy_x", "drop")]),  # before its file
    (11, 1, day(4), [("strategy_x", "mean")]),
    (12, 1, day(3), [("strategy_y", "drop")]),
    (13, 3, day(4), [("strategy_x", "drop")]),  # a file that does not load
    (14, 9, day(4), [("strategy_x", "drop")]),  # no such file
    (15, 2, day(5), None),
]
EXPECTED = {(1, 2, 2, 2, 0, 1), (2, 1, 0, 1, 0, 0)}


@pytest.mark.parametrize("forms_first", [True, False])
def test_any_order_of_arrival(spark, workdir, forms_first):
    def land(rows, schema, name, part):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{workdir}/{name}/part-{part}")

    # Later forms may arrive before earlier ones, and before or after their files.
    steps = [(UPLOADS[1:], REQUESTS[:2]), (UPLOADS[:1], REQUESTS[2:])] if forms_first else [(UPLOADS, []), ([], REQUESTS)]
    for part, (files, forms) in enumerate(steps):
        land(files, FILES, "files", part)
        land(forms, FORMS, "forms", part)
        streams = [spark.readStream.schema(s).parquet(f"{workdir}/{n}/part-*") for n, s in (("files", FILES), ("forms", FORMS))]
        browsing.serve_uploads(*streams, f"{workdir}/out", f"{workdir}/state").awaitTermination()
    assert {tuple(r) for r in browsing.served_view(spark, f"{workdir}/out").select(*browsing.VIEW).collect()} == EXPECTED
    files = {r["file_id"]: bytes(r["body"]) for r in browsing.served_files(spark, f"{workdir}/out").collect()}
    assert files.keys() == {1, 2} and b"b" in files[1]
