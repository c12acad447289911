"""Stored intermediate tables and connected components over stored links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.sinks import checkpoint_root, store_and_read


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table in the session's shared checkpoint folder and return that table.

    Later steps then restart from the table after a lost executor and never repeat its plan.
    """
    return store_and_read(df, f"{checkpoint_root(df.sparkSession)}/blotter-llm/{name}-{uuid.uuid4().hex}")


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of the undirected `links` (a, b) can reach: rows (node, root).

    Alternates two star steps until the links stop changing: every node passes its larger, then
    its smaller neighbours on to the smallest node it knows. The number of rounds grows with the
    logarithm of the largest component; a round only joins links to one minimum per node. Null
    nodes and links of a node to itself are ignored.
    """
    links = stored(links.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("x")).select("x.*").where("a <> b").distinct()
        links = stored(small, "links")
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())
