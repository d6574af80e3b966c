"""Connected components of a large graph, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblog.llm.staging import Staging


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach.

    Returns ``node`` and ``component``.  In each round every node takes the
    smallest label among its neighbours, then the label of that label, so the
    number of rounds grows with the logarithm of the longest path.
    """
    staging = Staging(edges.sparkSession, job)
    both = staging.table(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = staging.table(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        near = near.agg(F.min("component").alias("near"))
        found = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        beyond = labels.select(F.col("node").alias("new"), F.col("component").alias("beyond"))
        jumped = found.join(beyond, "new").select("node", "old", F.least("new", "beyond").alias("component"))
        after = staging.table(jumped, str(turn))
        changed = after.filter("component <> old").limit(1).count()
        staging.drop(str(turn - 1))
        labels = after.drop("old")
        if not changed:
            staging.drop("edges")
            return labels
