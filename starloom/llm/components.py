"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import runtime


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    first = np.arange(len(linked))
    while True:
        nearer = np.minimum(np.where(linked, first, len(linked)).min(axis=1), first)
        if (nearer == first).all():
            return first
        first = nearer


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. Expects ``u > v``."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    smaller = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node; ``component`` is the
    smallest node reachable. Links are undirected; self-links and NULLs are ignored.

    Large-star and small-star steps alternate until nothing changes, a number of rounds logarithmic in
    practice. No step gathers a node's neighbours: each is an aggregation and a join. Every round is
    written to the shared work folder, so a lost executor repeats one round at most."""
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    links = runtime.materialize(links, "links")
    seen = _fingerprint(links)
    while seen[0]:
        links = runtime.materialize(_small_star(_large_star(links)), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
