"""Connected components of a link table, by alternating star steps.

Each step replaces the links of every node by links to its smallest neighbour,
first for the larger neighbours and then for the smaller ones, until every
component is one star around its smallest node.  A node with very many links
is only ever aggregated to its minimum or joined, both of which Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("x")).select("x.u", "x.v")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of u (the larger ones, or the smaller ones and u) to their minimum."""
    smallest = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    near = edges.join(smallest, "u")
    if larger:
        near = near.where("v > u").select(F.col("v").alias("b"), F.col("m").alias("a"))
    else:
        near = near.select(F.explode(F.array("u", "v")).alias("b"), F.col("m").alias("a"))
    return near.where("a < b").select("a", "b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b); component is the smallest id reached."""
    spark = links.sparkSession
    links = materialize(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a < b").distinct(), "links")
    size = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = links.agg(size).first()
    while before[0][0]:
        large = _star(_both_ways(links), larger=True)
        links = materialize(spark, _star(large.select(F.col("b").alias("u"), F.col("a").alias("v")),
                                         larger=False), "links")
        after = links.agg(size).first()
        if after == before:
            break
        before = after
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())


def join_components(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``id, component`` after more links; only links between the components so far are followed."""
    if labels is None:
        return component_labels(links)
    of = lambda side: labels.select(F.col("id").alias(side), F.col("component").alias(f"{side}_now"))
    new = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("a_now", "a").alias("a"), F.coalesce("b_now", "b").alias("b"))
    moved = component_labels(new).select(F.col("id").alias("component"), F.col("component").alias("to"))
    known = labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    added = moved.join(labels.select(F.col("id").alias("component")), "component", "left_anti")
    return known.unionByName(added.select(F.col("component").alias("id"), F.col("to").alias("component")))


__all__ = ["component_labels", "join_components"]
