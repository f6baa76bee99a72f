from collections import defaultdict

from pyspark.sql import functions as F

from pricecast.llm.sharding import assign_shards, jump_shard


def test_one_more_shard_only_takes_rows(spark):
    ids = spark.range(20_000)
    for shards in (1, 7, 40):
        moved = ids.select(jump_shard(F.col("id"), shards).alias("old"), jump_shard(F.col("id"), shards + 1).alias("new")).collect()
        assert all(r.new in (r.old, shards) for r in moved)
        sizes = [sum(r.new == s for r in moved) for s in range(shards + 1)]
        assert max(sizes) < 1.25 * len(moved) / (shards + 1) and min(sizes) > 0.75 * len(moved) / (shards + 1)


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 50 if i % 9 else None, "x", i) for i in range(900)], "key long, shard string, other int")
    placed = assign_shards(rows, "key", 5, rows_per_block=20).collect()
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        shard_of[r.key].add(r.shard)
    assert len(placed) == 900 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert assign_shards(rows.limit(0), "key", 5).collect() == []
