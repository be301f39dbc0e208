"""What each filter of a chain removes, in every order in which the filters may run.

Filters fail documents independently, so all that matters of a document is the set of
filters that it fails. One pass counts the documents per part and set; the rest is
arithmetic on at most 2^k counts a part. The value v(S) of a coalition S of filters is
the number of documents that it removes. A filter's work at a step is the difference
between the coalitions after and before it. Its Shapley value comes from the potential
of the removal game: P of no filter is 0, and P(S) = (v(S) + sum of P(S without i)) / |S|;
the value of filter i is P(all) - P(all without i).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.columns import col
from sheetlens.session import materialize

WORD_BREAKS = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: A too few words, B too few different ones, C too many capitals, D signs of markup."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, part_col: str, filters: Sequence[Column], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, part, failed`` for every document; ``failed`` has bit i set if it fails filter i.

    One more filter, the last, fails documents whose text a smaller id has too. Texts
    are compared by their SHA-256 digests, and an id that is null is never larger.
    """
    text = F.coalesce(col(text_col), F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters)), F.lit(0))
    judged = docs.select(
        col(id_col).alias("doc_id"), F.coalesce(col(part_col), F.lit("")).alias("part"), bits.alias("bits"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    )
    judged = materialize(judged, "failed-filters")
    # Joining on the id as well spreads even a text that a third of all documents share.
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    is_copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    failed = F.col("bits") + F.when(is_copy, 1 << len(filters)).otherwise(0)
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", failed.alias("failed"))


def _without(coalition: int) -> Iterator[int]:
    """The coalitions with one filter less."""
    return (coalition & ~(1 << i) for i in range(coalition.bit_length()) if coalition >> i & 1)


def scaled_shapley(removed: Sequence[int], n_filters: int) -> list[int]:
    """Each filter's removals summed over all orders, from what every coalition removes.

    That is its Shapley value times the number of orders, which keeps the potentials whole.
    """
    orders = factorial(n_filters)
    potential = [0] * len(removed)
    for coalition in range(1, len(removed)):  # a coalition's parts have smaller numbers
        potential[coalition] = (orders * removed[coalition] + sum(potential[rest] for rest in _without(coalition))) // coalition.bit_count()
    return [potential[-1] - potential[~(1 << i) & (len(removed) - 1)] for i in range(n_filters)]


def _steps(names: Sequence[str], losses: Sequence[str]):
    """All steps of all orders for one part, from its counts per set of failed filters."""
    k = len(names)

    def steps(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        def removed_by(column: str) -> list[int]:
            known = list(zip(counts["failed"].tolist(), counts[column].tolist(), strict=True))
            return [sum(n for failed, n in known if failed & coalition) for coalition in range(1 << k)]

        total, removed, lost = int(counts["n"].sum()), removed_by("n"), {name: removed_by(name) for name in losses}
        shapley, everyone = scaled_shapley(removed, k), (1 << k) - 1
        rows = []
        for order in permutations(range(k)):
            before = 0
            for step, i in enumerate(order, start=1):
                after = before | 1 << i
                gone = removed[after] - removed[before]
                rows.append((
                    key[0], "".join(names[j] for j in order), step, total - removed[after], gone, removed[1 << i] - gone,
                    removed[everyone] - removed[everyone & ~(1 << i)], *(lost[name][after] - lost[name][before] for name in losses), shapley[i],
                ))
                before = after
        return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"])

    return steps


def audit_filters(failed: DataFrame, names: Sequence[str], losses: Mapping[str, Column]) -> DataFrame:
    """One row per ``part``, order of the filters and step, with what the step's filter does there.

    ``failed`` has the columns ``part`` and ``failed`` (bit i: fails filter i), and
    whatever the conditions in ``losses`` read. Counts within the part: ``kept`` after
    the step; ``removed`` by it; ``redundant``, which fail the filter but were removed
    earlier; ``unique_fails``, which fail no other filter; for every name in ``losses``
    the removed rows that meet its condition; ``shapley``, the filter's removals summed
    over all orders. A part with any row has all steps, with zeros. An empty table gives
    no rows. Each order is one row per filter, so keep the filters few.
    """
    counts = failed.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(met).alias(name) for name, met in losses.items()])
    fields = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in fields)
    # A part has at most one row here for every set of filters.
    return counts.groupBy("part").applyInPandas(_steps(list(names), list(losses)), schema)


def audit_text_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Audit the text filters A to D and E, exact copies of a text with a smaller id, per source.

    ``good_lost`` counts removed documents with label ``quality`` 1, ``toxic_lost`` those
    with label ``toxic`` 1. A null text counts as empty, a null source as an empty one. A
    document without a label is in neither; of several labels of one id any can say so.
    Repeated rows count each time, and rows of one id are never copies of each other.
    """
    filters = text_filters(F.coalesce(col(text_col), F.lit("")))
    failed = failed_filters(docs, part_col, list(filters.values()), id_col, text_col)
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 or toxic = 1")
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return audit_filters(failed.join(marks, "doc_id", "left"), [*filters, "E"], losses)
