"""Connected components of an edge table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.session import materialize


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node is linked to one smaller node that has no smaller one itself."""
    counts = pairs.groupBy("u").count().select("u", "count")
    above = pairs.select(F.col("v").alias("u")).distinct().withColumn("count", F.lit(1))
    return counts.unionByName(above).groupBy("u").agg(F.sum("count").alias("n")).where("n > 1").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has a link: ``node, component``.

    ``a`` and ``b`` name two long columns; ``component`` is the smallest node
    of the component. Self-links and repeated links change nothing; an empty
    edge table gives an empty result. Links with a null end are ignored.

    Alternates two star steps until only stars are left: every node first links
    its larger neighbours, then its smaller ones, to the smallest neighbour it
    knows. Both use a pre-aggregated minimum per node joined back to the edges,
    so a hub with millions of links is spread over tasks. The edges are written
    after every step pair, which bounds the lineage.
    """
    pairs = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "links",
    )
    while not _all_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = materialize(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node, component``) after more ``links`` (``a, b``) between nodes.

    Only the graph of whole components is searched, which is far smaller than that
    of all nodes. Nodes that were in no component may occur in ``links``.
    """
    known = groups.select("node", "component")
    ends = links
    for side in "ab":
        of = known.select(F.col("node").alias(side), F.col("component").alias(f"c{side}"))
        ends = ends.join(of, side, "left").withColumn(f"c{side}", F.coalesce(f"c{side}", side))
    merged = connected_components(ends, "ca", "cb").select(F.col("node").alias("component"), F.col("component").alias("merged"))
    moved = known.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
    fresh = merged.join(known, merged["component"] == known["node"], "left_anti").select(F.col("component").alias("node"), F.col("merged").alias("component"))
    return moved.unionByName(fresh)
