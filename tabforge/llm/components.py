"""Connected components of a link table, without collecting links or groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there, which cuts lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with u > v: point each node's neighbours, and the node, at the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.hint("merge").join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))))


def _is_flat(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and that one has none."""
    ends = (links.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
            .unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))))
    return (ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
            .where("below > 1 or (below = 1 and above = 1)").isEmpty())


def connected_components(links: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """``node, component`` for every node that has a link; a component is named by its smallest node.

    Rounds alternate between two steps that keep connectivity.  The first
    hangs every node's greater neighbours on the node's smallest neighbour;
    the second does so with the smaller ones.  Each star grows and trees
    flatten, so a few rounds suffice (none if all links are stars already),
    and a node with many links costs one partial minimum instead of a
    collected list.  Each round is written to
    the shared checkpoint folder, which cuts lineage.  Links from a node to
    itself and repeated links are allowed; NULL ends are ignored.

    Links take many times their file's size in memory, so they are always
    joined by a shuffle and never collected for a broadcast.
    """
    links = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull()))
    loops = links.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    links = stored(links.where("u > v").distinct(), "links")
    while not _is_flat(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (both.where("v > u").hint("merge").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = stored(_to_smallest(larger).where("u > v").distinct(), "links")
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
