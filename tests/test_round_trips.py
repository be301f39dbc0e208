"""Export jobs read back equal to their input (NaN and missing tokens as NULL)."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetlens.functions.columns import col
from sheetlens.functions.tokens import null_if_token
from sheetlens.plans import listings, survey


def expected(df):
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        t = f.dataType.simpleString()
        if t == "double":
            c = F.when(~F.isnan(c), c)
        if t == "string":
            c = null_if_token(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def test_listings_csv_round_trip(spark, sf001):
    back = listings.csv_round_trip_listings(spark, sf001)
    want = expected(listings.listings(spark, sf001))
    assert back.schema == want.schema
    assert back.count() == want.count()
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_survey_workbooks_round_trip(spark, sf001):
    back = survey.export_survey_workbooks(spark, sf001)
    want = expected(survey.survey(spark, sf001))
    assert back.count() == want.count()
    others = [c for c in want.columns if c != "submitted_at"]
    assert back.select(others).exceptAll(want.select(others)).isEmpty()
    joined = back.alias("b").join(want.alias("w"), "response_id")
    worst = joined.select(
        F.max(F.abs(F.timestamp_diff("MICROSECOND", F.col("b.submitted_at"), F.col("w.submitted_at"))))
    ).first()[0]
    assert worst is not None and worst <= 1000
