"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import settle


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node to its smallest neighbour.

    Gives one row for each link at most, and one more for each node where the smaller ones are tied.
    """
    pairs = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Settled, so that the join can split the links of one very large node over tasks.
    centres = settle(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre")))
    tied = pairs.join(centres, "a")
    if larger:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("centre").alias("b")).unionByName(
            centres.select("a", F.col("centre").alias("b"))
        )
    return tied.filter("a != b")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node that points to a smaller one points to just one, which points nowhere."""
    ends = links.select("a", F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("up")))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.count("*").alias("n")).filter("up > 0 AND n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (``a``, ``b``).

    Alternates two steps that keep components and pull nodes towards their smallest one, until
    every link leads there.  A node with very many links is joined, never gathered.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = settle(links)
    while not _all_stars(links):
        links = settle(_stars(settle(_stars(links, True)), False).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
