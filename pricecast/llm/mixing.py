"""Mix sources of a corpus to target weights, with a limit on repeats."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.storage import written

_BUCKET_BITS = 12


def source_targets(sources: DataFrame, total: float, most_epochs: float = 2.0) -> DataFrame:
    """Share ``total`` among ``sources`` (source, source_size, weight); adds ``target``.

    Targets are in proportion to the weights.  A source whose target passes
    ``most_epochs`` times its size is held there and the excess goes to the
    others by weight, until none is above.  Weights that are null or not
    positive get nothing.
    """
    capacity = F.col("source_size") * most_epochs
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level = 0.0  # words per unit of weight; rises as full sources drop out
    while True:
        full = capacity <= weight * level
        held, free = sources.agg(F.sum(F.when(full, capacity)), F.sum(F.when(~full, weight))).first()
        if not free:
            level = math.inf
            break
        higher = (total - (held or 0.0)) / free
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    share = F.when(weight > 0, capacity if math.isinf(level) else F.least(capacity, weight * level)).otherwise(0.0)
    return sources.withColumn("target", share)


def _mark(seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def _bucket(mark: Column) -> Column:
    return F.shiftright(mark, 63 - _BUCKET_BITS)


def _whole_size(size: Column) -> Column:
    return F.coalesce(size, F.lit(0)).cast("long")


def _in_ranges(mark: Column, size: Column, plan: Column) -> Column:
    """Whether the fraction of an epoch takes a document, but for the last one.  ``size`` is computed only where a range has a limit."""
    return F.coalesce(F.exists(plan["ranges"], lambda r: (mark > r["after"]) & (mark <= r["upto"]) & (
        r["most"].isNull() | (size <= r["most"]))), F.lit(False))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's source ``_mix_plan``.  No text is shuffled while the plan is small enough for Spark to broadcast."""
    return rows.join(plan, rows["source"].eqNullSafe(plan["_mix_source"])).drop("_mix_source")


def _with_source(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("source", "name")
    return left.join(right, left["source"].eqNullSafe(right["name"]), "left").drop("name")


def _range_ends(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the last mark up to which the documents after ``after``, none above ``most``, fit what is missing.

    Sources whose documents all fit are left out.
    """
    of, bucket = F.col("_mix_plan"), _bucket(F.col("mark"))
    rest = _with_plan(sized, _limits(plan, "open", "after", "most", "missing")).where(
        of["open"] & (F.col("mark") > of["after"]) & (of["most"].isNull() | (F.col("size") <= of["most"]))).select(
        "source", "size", "mark", bucket.alias("bucket"), of["missing"].alias("missing"))
    # First the bucket of the hash order, then the mark within it.
    filled = rest.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    filled = filled.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
    edge = filled.where("upto > missing").groupBy("source").agg(
        F.min("bucket").alias("edge"), F.min_by(F.col("upto") - F.col("words"), "bucket").alias("below"))
    inside = _with_source(rest, edge).where("bucket = edge").withColumn(
        "upto", F.col("below") + F.sum("size").over(Window.partitionBy("source").orderBy("mark")))
    cut = inside.where("upto <= missing").groupBy("source").agg(F.max("mark").alias("cut"))
    start = F.shiftleft(F.col("edge").cast("long"), 63 - _BUCKET_BITS)
    return _with_source(edge, cut).select("source", F.coalesce("cut", start - 1).alias("upto"))


def _limits(plan: DataFrame, *columns: str) -> DataFrame:
    return plan.select(F.col("source").alias("_mix_source"), F.struct(*columns).alias("_mix_plan"))


def _mix_plan(docs: DataFrame, weights: DataFrame, total_share: float, most_epochs: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` in random order, and per source how much of that order the mix takes.

    The plan has the columns ``_mix_source`` and ``_mix_plan``.
    """
    sized = written(docs.select(
        "doc_id", "source", _whole_size(F.col("size")).alias("size"),
        _mark(seed).alias("mark"), F.monotonically_increasing_id().alias("row")), "mix-rows")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("name"), "weight")
    sources = written(sources.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name"), "mix-sources")
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.col("target") / F.col("source_size")
    plan = source_targets(sources, total, most_epochs).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(epochs + 1e-12)).otherwise(0).alias("whole"))
    plan = plan.withColumn("need", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    plan = plan.select("*", F.col("need").alias("missing"), (F.col("need") > 0).alias("open"), F.lit(-1).cast("long").alias("after"),
                       F.lit(None).cast("double").alias("most"),
                       F.array().cast("array<struct<after: bigint, upto: bigint, most: double>>").alias("ranges"))

    # A range of the order ends at a document that doesn't fit.  The next one goes on behind it with documents of up to
    # half of what is missing, so that each range at least halves that or takes all of them.
    kept = ["source", "source_size", "target", "whole", "need"]
    while True:
        upto = F.coalesce("upto", F.lit((1 << 63) - 1))
        added = F.concat("ranges", F.array(F.struct("after", upto.alias("upto"), "most")))
        plan = written(_with_source(plan, _range_ends(sized, plan)).select(
            *kept, F.when(F.col("open"), added).otherwise(F.col("ranges")).alias("ranges"),
            F.when(F.col("open"), upto).otherwise(F.col("after")).alias("after")), "mix-plan")
        of = F.col("_mix_plan")
        chosen = _with_plan(sized, _limits(plan, "need", "ranges", "after")).withColumn("extra", _in_ranges(F.col("mark"), F.col("size"), of))
        missing = written(chosen.groupBy("source").agg(
            (F.first(of["need"]) - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("missing")), "mix-missing")
        off = F.abs(F.col("size") - F.col("missing"))
        fits = (F.col("mark") > of["after"]) & (F.col("size") > 0) & (F.col("size") <= F.col("missing") / 2)
        left = _with_source(chosen.where(~F.col("extra")), missing).where(off < F.col("missing")).groupBy("source").agg(
            F.min_by(F.struct("mark", "row"), F.struct(off, "mark", "row")).alias("last"),
            F.min(off).alias("off"), F.min(F.when(fits, F.col("size"))).alias("shortest"))
        plan = written(_with_source(_with_source(plan, missing), left).select(
            *kept, "ranges", "after", "missing", "last", (F.col("missing") / 2).alias("most"),
            F.coalesce(F.col("off") > F.col("shortest"), F.lit(False)).alias("open")), "mix-limits")
        if plan.where("open").isEmpty():
            return sized, _limits(plan, "source_size", "target", "whole", "ranges", "last")


def mix_sources(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, most_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often to take each document so that the sources meet their weights.

    ``docs`` has doc_id, source and size; ``weights`` has source and weight.
    Returns those columns of ``docs`` with source_size, target and
    ``repeats``.  The mix holds ``total_share`` times the corpus.

    A source is repeated as a whole for each full epoch of its target.  The
    fraction left is a seeded random part: documents in the order of a hash,
    up to the words still needed.  A document too long for the rest is passed
    over while shorter ones follow, and one last document fits the rest best.  Null is a source like any other.  Documents without size, and
    sources without weight, follow the same rule and add no words.  Reruns
    agree, as equal rows are alike.
    """
    sized, plan = _mix_plan(docs, weights, total_share, most_epochs, seed)
    of = F.col("_mix_plan")
    taken = _in_ranges(F.col("mark"), F.col("size"), of) | F.coalesce(F.col("row") == of["last"]["row"], F.lit(False))
    return _with_plan(sized, plan).select("doc_id", "source", "size", "_mix_plan.source_size", "_mix_plan.target",
                                          (of["whole"] + taken.cast("int")).cast("int").alias("repeats"))


def repeat_documents(docs: DataFrame, size: Column, weights: DataFrame, total_share: float = 1.5, most_epochs: float = 2.0,
                     seed: int = 0) -> DataFrame:
    """The mix itself: whole rows of ``docs``, each as often as ``mix_sources`` takes it.

    ``size`` is computed from a row of ``docs``.  Rows with the same source,
    id and size are taken equally often, also without an id.
    """
    plan = _mix_plan(docs.select("doc_id", "source", size.alias("size")), weights, total_share, most_epochs, seed)[1]
    of = F.col("_mix_plan")
    taken = _in_ranges(_mark(seed), _whole_size(size), of) | F.coalesce(_mark(seed) == of["last"]["mark"], F.lit(False))
    times = (of["whole"] + taken.cast("int")).cast("int")
    return _with_plan(docs, plan).withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(True), times))).select(docs.columns)
