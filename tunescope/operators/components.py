"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.workspace import new_run_dir


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (two columns of one type) with its component.

    Returns ``node`` and ``component``, the smallest node reachable from it. Links with a
    null end are ignored; a node linked only to itself is a component of its own.

    Each round replaces links by shorter ones that keep the components: every node ties
    its larger neighbours to its smallest one, then does the same with its smaller
    neighbours. What remains at the end is one star per component. The number of rounds
    grows with the logarithm of the number of nodes, whatever the shape of the graph or
    the order of its node ids, so there is no limit on rounds. A node with very many links
    costs only partial minimums and a join that adaptive execution can split.
    """
    folder = new_run_dir(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    ends = links.select(a.alias("a"), b.alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    pairs = _stored(
        ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), folder, "links"
    )
    loops = pairs.where("high = low").select(F.col("high").alias("node"))
    links_now, before, turn = pairs.where("high <> low"), None, 0
    while True:
        both = links_now.select(F.col("high").alias("at"), F.col("low").alias("to")).unionAll(
            links_now.select(F.col("low").alias("at"), F.col("high").alias("to"))
        )
        least = both.groupBy("at").agg(F.min("to").alias("least"))
        least = least.select("at", F.least("at", "least").alias("least"))
        upward = both.join(least, "at").where("to > at").select(
            F.col("to").alias("at"), F.col("least").alias("to")
        ).distinct()
        least = upward.groupBy("at").agg(F.min("to").alias("least"))
        downward = upward.join(least, "at").where("to <> least").select(
            F.col("to").alias("high"), F.col("least").alias("low")
        )
        links_now = _stored(
            downward.unionAll(least.select(F.col("at").alias("high"), F.col("least").alias("low"))).distinct(),
            folder, f"round={turn}",
        )
        state = links_now.agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x"),
            F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("s"),
        ).first()
        if state == before:
            break
        before, turn = state, turn + 1
    leaves = links_now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links_now.select(F.col("low").alias("node")).distinct()
    alone = loops.join(leaves, "node", "left_anti").join(roots, "node", "left_anti")
    return leaves.unionAll(roots.unionAll(alone).select("node", F.col("node").alias("component")))
