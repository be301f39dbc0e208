"""Near-duplicate documents by MinHash signatures of their word shingles.

A text's words are the runs of characters other than ASCII white space, with
A-Z lower-cased; its set holds the distinct runs of five words (a shorter text
is one run). Two texts are linked when the exact similarity of their sets
(intersection over union) reaches the threshold.

Signatures come from one hash pass: the shingle hashes are dealt into equal
bins by their leading bits, the smallest of each bin is kept, and an empty bin
borrows from the first filled bin of its own fixed random order. Groups of bins
make buckets. Within a bucket texts are compared with its centre only, so a
bucket of n texts gives n - 1 candidate pairs. A second round draws a few new centres
and compares only texts that are not connected yet. That joins large groups cheaply.
Texts whose buckets still hold several groups are then searched exactly: two similar
sets must share one of their rarest shingles, so each such shingle pairs its holders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.memory import release_memory
from sheetlens.llm.components import connected_components, merge_components
from sheetlens.llm.shingles import WordHashes, mix, shingle_set
from sheetlens.operators.common import join_per_group
from sheetlens.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# Texts at the threshold share one given bucket with probability 0.75^4 = 0.32
# and none of the 32 with probability 5e-6.
BANDS = 32
BINS_PER_BAND = 4
# Centres that a bucket draws after the first round.
CENTRES = 4


def _borrowing_order(bins: int) -> np.ndarray:
    """For each bin the order in which it looks for a filled one, itself first."""
    rng = np.random.default_rng(7)
    order = np.argsort(rng.random((bins, bins)), axis=1)
    own = order == np.arange(bins)[:, None]
    return np.concatenate([np.arange(bins)[:, None], order[~own].reshape(bins, bins - 1)], axis=1)


class Signer:
    """Turns a sorted shingle set into one bucket number per band."""

    def __init__(self, bands: int = BANDS, bins_per_band: int = BINS_PER_BAND):
        self.shape = (bands, bins_per_band)
        bins = bands * bins_per_band
        self.order = _borrowing_order(bins)
        self.edges = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
        self.band_ids = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        first = np.searchsorted(shingles, self.edges)
        filled = np.append(first[1:], len(shingles)) > first
        donor = self.order[np.arange(len(first)), filled[self.order].argmax(axis=1)]
        minima = shingles[first[donor]].reshape(self.shape)
        total = self.band_ids.copy()
        for column in range(self.shape[1]):
            total = mix(total + minima[:, column])
        return total.view(np.int64)


def _text_key(words: list[bytes]) -> bytes:
    return hashlib.md5(b" ".join(words), usedforsecurity=False).digest()


def text_key(text: Column) -> Column:
    """The key that texts of the same words share; null for a null or blank text."""

    @F.arrow_udf("binary")
    def keys(texts):
        import pyarrow as pa

        # One text's words at a time: those of a whole batch would take ten times its size.
        words = ((text or b"").lower().split() for text in texts.to_pylist())
        return pa.array([_text_key(w) if w else None for w in words], pa.binary())

    return keys(text.cast("binary"))


def _sign(width: int):
    def signed(batches: Iterator) -> Iterator:
        import pyarrow as pa

        hashes, signer = WordHashes(), Signer()
        for batch in batches:
            keys, sizes, buckets = [], [], []
            for text in batch.column(1).to_pylist():
                words = (text or b"").lower().split()
                shingles = shingle_set(hashes.of(words), width)
                keys.append(_text_key(words) if words else None)
                sizes.append(len(shingles))
                buckets.append(signer.buckets(shingles) if words else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "buckets"],
            )
        del hashes
        release_memory()

    return signed


def _sets(width: int):
    def made(batches: Iterator) -> Iterator:
        import pyarrow as pa

        hashes, seen = WordHashes(), set()
        for batch in batches:
            nodes, sets = [], []
            for node, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = text.lower().split()
                if node not in seen and _text_key(words) == key:  # a repeated doc_id may carry other texts too
                    seen.add(node)
                    nodes.append(node)
                    sets.append(shingle_set(hashes.of(words), width).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"]
            )

    return made


def _around_centres(members: DataFrame, round_no: int, groups: DataFrame | None = None) -> DataFrame:
    """The buckets that hold texts of several groups, with the centres of each.

    Gives ``bucket, node, size, component, centres``. The first round takes the
    smallest node as the only centre; a later round draws ``CENTRES`` per bucket
    by reordering the nodes with masks of the bucket.
    """
    members = members.select("bucket", "node", "size")
    if groups is None:
        members = members.withColumn("component", F.col("node"))
    else:
        members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    masks = [F.xxhash64("bucket", F.lit(round_no), F.lit(k)) for k in range(CENTRES)] if round_no else [F.lit(0).cast("long")]
    drawn, centres = [], []
    for k, mask in enumerate(masks):
        rank = F.col("node").bitwiseXOR(mask)
        drawn += [F.min(rank).alias(f"rank{k}"), F.min_by("component", rank).alias(f"component{k}"), F.min_by("size", rank).alias(f"size{k}")]
        node = F.col(f"rank{k}").bitwiseXOR(mask)
        centres.append(F.struct(node.alias("node"), F.col(f"component{k}").alias("component"), F.col(f"size{k}").alias("size")))
    buckets = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), *drawn)
    return members.join(buckets.where("low < high").select("bucket", F.array(*centres).alias("centres")), "bucket")


def _candidates(crowded: DataFrame, round_no: int, min_percent: int) -> DataFrame:
    """Pairs of a bucket's centres with the texts of other groups: ``a, b``.

    Sets whose sizes alone rule out the similarity are not paired. The first
    round pairs a text only with the centre that most of its buckets share, which
    settles many groups.
    """

    def possible(centre: Column) -> Column:
        near = F.least("size", centre["size"]) * 100 >= F.greatest("size", centre["size"]) * min_percent
        return (centre["component"] != F.col("component")) & near

    pairs = crowded.select("node", F.explode(F.filter("centres", possible)["node"]).alias("centre"))
    if not round_no:
        pairs = pairs.groupBy("node").agg(F.mode("centre", True).alias("centre"))
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _sharing_rare_shingles(crowded: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """All pairs from different groups of ``crowded`` that can be similar: ``a, b``.

    Every set is put in one order, rarest shingle first, where those that only one
    group holds come before all others. From the first shingle that two sets share,
    neither may have fewer shingles left than their similarity needs. So the shorter
    set is looked up by few shingles, which a large family seldom has in common.
    """
    texts = crowded.select("node", "component").distinct()
    each = sets.join(texts, "node").select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    ordered = (
        each.join(shared.where("low < high").select("shingle", "holders"), "shingle")
        .groupBy("node", "component", "size")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
        .select("node", "component", "size", F.size("common").alias("n"), F.posexplode("common").alias("at", "entry"))
        .select("node", "component", "size", (F.col("n") - F.col("at")).alias("left"), F.col("entry.shingle").alias("shingle"))
    )
    ordered = materialize(ordered.where(F.col("left") * 100 >= F.col("size") * min_percent), "rare-shingles")
    short = ordered.where(F.col("left") * (100 + min_percent) >= F.col("size") * 2 * min_percent).alias("s")
    long = ordered.alias("l")
    possible = F.least("s.left", "l.left") * (100 + min_percent) >= (F.col("s.size") + F.col("l.size")) * min_percent
    met = (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.component") != F.col("l.component")) & (F.col("s.size") <= F.col("l.size"))
    pairs = short.join(long, met & possible)
    return pairs.select(F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    size_a, size_b = F.size("set_a"), F.size("set_b")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("common", common)
        .where(F.col("common") * 100 >= (size_a + size_b - F.col("common")) * min_percent)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Group near-duplicate texts: ``doc_id, n_shingles, component_id, kept``.

    One row per input row. ``component_id`` is the smallest id reachable over
    links, the row's own included, and ``kept`` marks the rows carrying it.
    Equal texts are compared once, however many copies there are. Null or blank
    texts have no shingles and link with nothing. Rows that repeat an id are
    judged by their own text each. A row without an id is never a link's end: it
    stays, with a null ``component_id``. Other columns are ignored.
    """
    return grouped_texts(docs, id_col, text_col, shingle_words, min_percent).select("doc_id", "n_shingles", "component_id", "kept")


def grouped_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """``near_duplicates`` with the ``text_key`` of each row and ``chosen``.

    ``chosen`` marks the one text that stands for its group, also where several texts
    of a group carry the smallest id.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = materialize(
        rows.mapInArrow(_sign(shingle_words), "doc_id long, text_key binary, n_shingles long, buckets array<long>"),
        "signatures",
    )
    # One node for each distinct text; its number is stable once written.
    texts = materialize(
        signed.where("text_key is not null and doc_id is not null")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets"), F.first("n_shingles").alias("size"))
        .withColumn("node", F.monotonically_increasing_id()),
        "texts",
    )
    members = texts.select("node", "size", F.explode("buckets").alias("bucket"))
    crowded = materialize(_around_centres(members, 0), "buckets")
    wanted = materialize(
        texts.join(crowded.select("node").distinct(), "node").select(F.col("first_id").alias("doc_id"), "node", "text_key"), "wanted"
    )
    sets = materialize(
        join_per_group(rows.where("doc_id is not null and text is not null"), wanted, ["doc_id"])
        .select("node", "text_key", "text")
        .mapInArrow(_sets(shingle_words), "node long, shingles array<long>"),
        "sets",
    )
    found = materialize(_links(_candidates(crowded, 0, min_percent), sets, min_percent), "found")
    groups = materialize(connected_components(found), "groups")
    for search in (lambda rest: _candidates(rest, 1, min_percent), lambda rest: _sharing_rare_shingles(rest, sets, min_percent)):
        crowded = materialize(_around_centres(crowded, 1, groups), "buckets")
        found = materialize(_links(search(crowded), sets, min_percent), "found")
        groups = materialize(merge_components(groups, found), "groups")
    named = texts.select("text_key", "node", "first_id").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min(F.struct("first_id", "text_key")).alias("best"))
    chosen = (F.col("text_key") == F.col("best.text_key")).alias("chosen")
    by_text = materialize(named.join(smallest, "component").select("text_key", "component_id", chosen), "named")
    component = F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        signed.select("doc_id", "text_key", "n_shingles")
        .join(by_text, "text_key", "left")
        .select("doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), "chosen")
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
