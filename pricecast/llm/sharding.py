"""Even, stable shards of a corpus by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, that holds ``key`` among ``shards``.

    Each key makes a sequence of jumps to ever higher shards, drawn from its
    hash, and stays at the last one below ``shards``.  The sequence doesn't
    depend on ``shards``, so one more shard takes its share of the keys from
    all others and moves nothing else.  No table of shards is kept.
    """

    def jump(at: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        landing = F.floor((at["next"] + 1) * (F.lit(float(1 << 31)) / draw))
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), landing.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # A key needs about ln(shards) jumps; the few that need more get all steps there can be.
    few = min(shards, 12)
    at = F.aggregate(F.sequence(F.lit(1), F.lit(few)), start, jump)
    if shards > few:
        rest = F.when(at["next"] < shards, F.sequence(F.lit(few + 1), F.lit(shards))).otherwise(F.array().cast("array<int>"))
        at = F.aggregate(rest, at, jump)
    return at["shard"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, rows_per_block: int = 100_000) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard without gaps from 0.

    Slots follow blocks of keys, then the key and the other columns, so a
    shard of any size is numbered by many tasks.  Rows with equal keys,
    nulls included, share a shard and have places of their own.  Columns
    named ``shard`` and ``slot`` are replaced.
    """
    others = [c for c in rows.columns if c not in ("shard", "slot")]
    blocks = rows.count() // (shards * rows_per_block) + 1
    placed = rows.select(*others, jump_shard(F.col(key), shards).alias("shard"),
                         F.pmod(F.xxhash64(F.lit("block"), F.col(key)), F.lit(blocks)).alias("_block"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_block").orderBy(key, *(c for c in others if c != key))
    return (placed.withColumn("_place", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "_block"])
            .select(*others, "shard", (F.col("_place") + F.col("_offset")).alias("slot")))
