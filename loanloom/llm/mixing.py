"""Interleave sources into a single training order using time-varying mixture weights.

A schedule assigns each source a weight at evenly spaced knots from the start of training (0) to the end (1). Source
shares are linearly interpolated between knots and integrated to give each source's cumulative token demand. Each
source's documents follow a seeded order that repeats every epoch. A document's position is the training time at which
cumulative demand reaches its middle token. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.execution import Stored, checkpoint, checkpoint_with_stats
from loanloom.llm.documents import count_words, text_or_empty, with_struct_fields
from loanloom.llm.spans import let
from loanloom.operators.joins import join_stored_lookup

# Rows with the same id and size (e.g. duplicates or null ids) share a sort key, ``turn``.
# Keys with more rows than this are salted.
MAX_TIED_ROWS = 1_000


def _with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based global ``rank`` from row numbers and range partition offsets. The ordering must have no ties."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("part", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        partitioned.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("part").orderBy(*order_by))
        - 1
    )
    return partitioned.join(F.broadcast(partition_offsets), "part").select(
        *df.columns, rank.alias("rank")
    )


def cycle_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    sources = _with_global_rank(
        docs.select("source").distinct(), F.col("source").asc_nulls_last()
    )
    weight = F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)]
    return sources.select("source", weight.alias("weight"))


def build_ramp_schedule(weights: DataFrame) -> DataFrame:
    """Build a linear ramp that starts as close to uniform as possible and averages to each source's ``weight``."""
    weights = checkpoint(weights)
    mean, minimum = weights.agg(F.avg("weight"), F.min("weight")).first()
    ramp_factor = (
        min(1.0, minimum / (mean - minimum))
        if mean is not None and mean > minimum
        else 0.0
    )
    weight_delta = ramp_factor * (F.lit(mean) - F.col("weight"))
    endpoints = F.col("weight") + weight_delta, F.col("weight") - weight_delta
    return weights.select("source", F.array(*endpoints).alias("weights"))


def integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return the normalised ``shares`` and cumulative ``demand`` of each ``source`` at every schedule knot.

    Null, negative and missing weights are treated as 0. Weights for duplicate sources are summed. A schedule with a
    single knot is constant.
    """
    n_knots = schedule.agg(F.max(F.size("weights"))).first()[0] or 1
    knots = range(n_knots) if n_knots > 1 else (0, 0)
    weight_columns = [f"weight{index}" for index in range(len(knots))]
    cleaned = (
        F.expr(f"greatest(nanvl(double(get(weights, {knot})), 0D), 0D)")
        for knot in knots
    )
    weights = schedule.groupBy("source").agg(
        *(F.sum(weight).alias(name) for weight, name in zip(cleaned, weight_columns))
    )
    totals = weights.agg(*map(F.sum, weight_columns)).first()
    shares = F.array(
        *(F.col(name) / (total or 1.0) for name, total in zip(weight_columns, totals))
    )

    def add_trapezoid(demand: Column, segment: Column) -> Column:
        area = (F.col("shares")[segment] + F.col("shares")[segment + 1]) / (
            2 * (len(weight_columns) - 1)
        )
        return F.array_append(demand, F.element_at(demand, -1) + area)

    demand = F.aggregate(
        F.sequence(F.lit(0), F.lit(len(weight_columns) - 2)),
        F.array(F.lit(0.0)),
        add_trapezoid,
    )
    return weights.select("source", shares.alias("shares")).withColumn("demand", demand)


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the time at which ``demand`` reaches ``fraction`` of its total by solving that segment's quadratic."""
    demand, shares = F.col("demand"), F.col("shares")
    n_segments = F.size(shares) - 1

    def solve_segment(target: Column, segment: Column) -> Column:
        area = (target - demand[segment]) * n_segments
        rate = shares[segment]
        slope = shares[segment + 1] - shares[segment]
        root = F.try_divide(
            2 * area,
            rate + F.sqrt(F.greatest(rate * rate + 2 * slope * area, F.lit(0.0))),
        )
        return (segment + F.least(root, F.lit(1.0))) / n_segments

    def find_time(target: Column) -> Column:
        return let(
            F.size(F.filter(demand, lambda value: value < target)) - 1,
            lambda segment: solve_segment(target, segment),
        )

    return let(fraction * F.element_at(demand, -1), find_time)


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget in proportion to total demand, iteratively redistributing the excess from capped sources."""
    weight = F.coalesce(F.element_at("demand", -1), F.lit(0.0))
    capacity = F.col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale > capacity
        corpus_size, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * scale, capacity))
        scale = max(
            scale, (budget * corpus_size - (capped_tokens or 0.0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _salt_skewed_keys(df: DataFrame, skewed_keys: Stored) -> DataFrame:
    """Salt skewed ``turn`` keys with a per-row rank so that their rows are distributed across all buckets.

    Physical row position only breaks ties between rows with equal ``content``, so the result is independent of
    partitioning.
    """
    skewed_rows = checkpoint(
        join_stored_lookup(df, skewed_keys, ["turn"], "semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    salted_rows = _with_global_rank(skewed_rows, "turn", "content", "copy").withColumn(
        "turn", F.xxhash64("turn", "rank")
    )
    return join_stored_lookup(df, skewed_keys, ["turn"], "anti").union(
        salted_rows.select(df.columns)
    )


def assign_positions(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its training ``positions``.

    ``schedule`` has a ``source`` column and a ``weights`` array. ``size`` is a document's token count and defaults to
    its word count. The mixture contains ``budget`` times the corpus size, with each source capped at ``max_epochs``
    epochs. Redistributing the excess preserves the shape of each source's demand curve. Documents are sampled whole,
    once per position, so a source deviates from its target by at most half a document.

    Null is treated as a regular source. Unscheduled sources and documents with no tokens get no positions. Duplicate
    rows count as separate documents. The result is deterministic for given rows and seed, regardless of partitioning.

    A source with n documents is hashed into about sqrt(n) buckets. Cumulative sums are computed within buckets and then
    across them, so no single task sorts a large source or all rows with a null or heavily duplicated id.
    """
    size = (
        count_words(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    sized_docs = docs.select(
        "source", size.alias("size"), "doc_id", F.struct("*").alias("document")
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    content_hash = F.xxhash64(F.col("document").cast("string"))
    keyed_docs = sized_docs.withColumns({"turn": sort_key, "content": content_hash})
    doc_sizes = checkpoint(keyed_docs.select("source", "size", "turn"))
    skewed_keys = checkpoint_with_stats(
        doc_sizes.groupBy("turn").count().filter(F.col("count") > MAX_TIED_ROWS)
    )
    if skewed_keys.n_rows:
        keyed_docs = _salt_skewed_keys(keyed_docs, skewed_keys)
        doc_sizes = checkpoint(keyed_docs.select(doc_sizes.columns))

    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    demand_curves = integrate_schedule(schedule).withColumnRenamed(
        "source", "scheduled"
    )
    sources = checkpoint_with_stats(
        source_stats.join(demand_curves, F.expr("source <=> scheduled"), "left").drop(
            "scheduled"
        )
    )
    targets = checkpoint_with_stats(_with_targets(sources.table, budget, max_epochs))

    def assign_buckets(df: DataFrame) -> DataFrame:
        bucket_id = F.pmod("turn", F.ceil(F.sqrt("n_docs"))).alias("number")
        return join_stored_lookup(df, targets, ["source"]).withColumn(
            "pile", F.struct("source", bucket_id)
        )

    def sum_preceding_sizes(partition_by: str, *order_by: Column | str) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_sizes = (
        assign_buckets(doc_sizes).groupBy("pile").agg(F.sum("size").alias("size"))
    )
    bucket_offsets = bucket_sizes.select(
        "pile", sum_preceding_sizes("pile.source", "pile.number").alias("earlier")
    )
    midpoint = (
        F.col("earlier")
        + sum_preceding_sizes("pile", "turn", "content")
        + F.col("size") / 2
    )
    bucketed_docs = (
        assign_buckets(keyed_docs)
        .join(bucket_offsets.hint("shuffle_hash"), "pile")
        .withColumn("middle", midpoint)
    )

    def compute_position(epoch: Column) -> Column:
        return _invert_cumulative_demand(
            F.least(
                (F.col("middle") + epoch * F.col("source_size")) / F.col("target"),
                F.lit(1.0),
            )
        )

    n_samples = F.when(
        F.col("size") > 0,
        F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")),
    )
    positions = F.when(
        n_samples > 0,
        F.transform(F.sequence(F.lit(0), n_samples - 1), compute_position),
    ).otherwise(F.array())
    document = F.col("document")
    for name in ("size", "source_size", "target"):
        document = document.withField(name, F.col(name))
    return bucketed_docs.select(
        document.withField("positions", positions).alias("document")
    ).select("document.*")


def build_training_order(positioned_docs: DataFrame) -> DataFrame:
    """Explode documents into one row per sample, with a zero-based ``epoch`` and a ``position``.

    Rows are range-partitioned and sorted by position, with ties broken by source and id. When written out, they are
    globally ordered across files.
    """
    samples = F.transform(
        "positions",
        lambda position, epoch: F.struct(
            epoch.alias("epoch"), position.alias("position")
        ),
    )
    return (
        with_struct_fields(positioned_docs, F.explode(samples))
        .drop("positions")
        .orderBy("position", "source", "doc_id")
    )
