"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.storage import written


#: Tasks over which the links of one node are spread.
_SALTS = 16


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach: ``node`` and ``component``.

    ``links`` has two columns of nodes; their order, repeats, nulls and
    links of a node to itself don't matter.  Nodes that are the smallest of
    their component, alone or not, have no row.  Links are turned to ever smaller neighbours until all point
    at the smallest of their component, in about as many rounds as the
    logarithm of its width.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("root").alias("component"))
        before = state
        # First all greater neighbours of a node point at its least one, then its lesser neighbours do.
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        # The centre of a large star has most links, so these are met in several tasks.
        spread = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        salted = both.where("root > node").withColumn("salt", F.pmod(F.xxhash64("root"), F.lit(_SALTS)).cast("int"))
        up = salted.join(spread, ["node", "salt"]).select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(least, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = written(least.withColumnRenamed("low", "root").union(down).distinct(), "links")
