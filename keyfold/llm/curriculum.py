"""Mix sources according to target weights that may change over the course of training.

A source's *schedule* lists its weight at evenly spaced points from the start of training (0) to its
end (1), with linear interpolation in between. The schedule's integral determines the source's share of
the budget, and its cumulative integral gives the number of words to sample by each point. Inverting the
cumulative integral gives each document copy its training position, and a range sort orders the copies.

Sources stay in DataFrames throughout, and a source's documents are never collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    exists,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from keyfold.llm.spread import (
    null_safe_join,
    row_digest,
    salted_left_join,
    join_documents,
    with_exclusive_prefix_sum,
)
from keyfold.runtime import HASHED_ROW_BYTES, materialize, max_broadcast_bytes


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign `schedules` round-robin to sources in code point order, nulls last. Returns `source` and `schedule`."""
    sources = materialize(docs.select(col(source_col).alias("source")).distinct())
    ranked = with_exclusive_prefix_sum(
        sources, "rank", lit(1), [col("source").asc_nulls_last()]
    )
    schedule_array = array(
        *(array(*(lit(float(weight)) for weight in schedule)) for schedule in schedules)
    )
    return ranked.select(
        "source",
        schedule_array[(col("rank") % len(schedules)).cast("int")].alias("schedule"),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    carry: Sequence[Column] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many times each document is sampled, and at which training positions.

    `budget` times the total word count is allocated to sources by integrated weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources. Whole documents
    are sampled epoch by epoch in an order determined by `seed`, which meets the target to within half a document.

    Returns one row per input row: the id, the named `carry` columns, `size` (word count, split on ASCII
    whitespace), `source_size`, `target` and `positions`, with one position from 0 to 1 per sampled copy.

    Null and empty texts have size 0 and are never sampled. Null is a valid source, and a source without
    a schedule has weight 0. Duplicate rows and rows with a null id count as separate documents.
    Other columns are ignored, and an empty input produces an empty plan. The result is deterministic.
    """
    doc_sizes = docs.select(
        struct(col(id_col), *carry).alias("carried"),
        col(source_col).alias("source"),
        coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(seed), id_col, text_col).alias("draw"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes)
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        _with_schedule_integrals(
            null_safe_join(
                source_sizes, schedules.select("source", "schedule"), ["source"], "left"
            )
        )
    )
    row_bytes = coalesce(
        octet_length(col("source").cast("string")), lit(0)
    ) + 16 * size("schedule")
    num_sources, table_bytes = sources.agg(
        count("*"), F.sum(row_bytes + 2 * HASHED_ROW_BYTES)
    ).first()
    sources = _with_targets(sources, budget, max_epochs)

    doc_offsets = with_exclusive_prefix_sum(
        doc_sizes, "before", col("size"), ["draw", "row"], ["source"], num_sources
    )
    if (table_bytes or 0) <= max_broadcast_bytes(docs.sparkSession):
        doc_offsets = null_safe_join(doc_offsets, broadcast(sources), ["source"])
    else:
        doc_offsets = salted_left_join(doc_offsets, sources, ["source"], ["row"])

    midpoint = col("before") + col("size") / 2
    epoch_offsets = array(
        *(midpoint + epoch * col("source_size") for epoch in range(max_epochs))
    )
    sampled = F.filter(
        epoch_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled,
        lambda offset: _invert_schedule_integral(
            offset / col("target") * col("weight")
        ),
    )
    return doc_offsets.select(
        "carried.*", "size", "source_size", "target", positions.alias("positions")
    )


def build_training_sequence(
    docs: DataFrame, schedules: DataFrame, **options
) -> DataFrame:
    """Range-sort the copies sampled by `plan_mix` by position and number them, without shuffling any text.

    Returns one row per copy: the id, `size`, `source_size`, `target`, `position` and `step`, its zero-based index
    in the output of `mix_documents`. A document that is never sampled has one row, with a null position
    and step. Since ids may be null or duplicated, the copies of an input row share a surrogate key, `document`,
    which is the only column that may differ between runs.
    """
    plan = plan_mix(docs, schedules, carry=[row_digest().alias("_identity")], **options)
    plan = materialize(plan.withColumn("document", monotonically_increasing_id()))
    copies = plan.withColumn("position", explode_outer("positions")).drop("positions")
    position = col("position")
    ordered = with_exclusive_prefix_sum(
        copies, "step", lit(1), [position.asc_nulls_last(), "_identity", "document"]
    )
    return ordered.withColumn("step", when(position.isNotNull(), col("step"))).drop(
        "_identity"
    )


def mix_documents(
    docs: DataFrame, schedules: DataFrame, position_col: str | None = None, **options
) -> DataFrame:
    """Return every document copy sampled by `plan_mix`, with all its columns, range-sorted by position.

    If `position_col` is set, the position is added under that name, replacing any existing column.
    """
    plan = plan_mix(docs, schedules, carry=[row_digest().alias("_identity")], **options)
    copies = plan.select("_identity", explode("positions").alias("position"))
    ordered = join_documents(copies, docs, "_identity").orderBy("position", "_identity")
    if position_col:
        ordered = ordered.withColumn(
            "doc", col("doc").withField(position_col, col("position"))
        )
    return ordered.select("doc.*")


def _with_schedule_integrals(sources: DataFrame) -> DataFrame:
    """Add `demand`, the cumulative integral at each schedule point, and `weight`, the total integral."""
    raw_schedule = col("schedule").cast("array<double>")
    is_invalid = exists(
        raw_schedule,
        lambda weight: weight.isNull() | (weight < 0) | (weight >= float("inf")),
    )
    schedule = (
        when(
            is_invalid,
            raise_error("A schedule's weights must be finite and not negative"),
        )
        .when(size(raw_schedule) > 1, raw_schedule)
        .otherwise(array_repeat(coalesce(get(raw_schedule, 0), lit(0.0)), 2))
    )
    weights = col("schedule")
    num_segments = size("schedule") - 1
    cumulative_integral = aggregate(
        sequence(lit(1), num_segments),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / (2 * num_segments)
        ),
    )
    integrated = sources.withColumn("schedule", schedule).withColumn(
        "demand", cumulative_integral
    )
    return integrated.withColumn("weight", element_at("demand", -1))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (weight * rate >= cap)
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", least(cap, weight * rate))
        rate = next_rate


def _invert_schedule_integral(area: Column) -> Column:
    """Return the position at which the schedule's integral reaches `area`. Requires 0 < `area` < total integral."""
    weights = col("schedule")
    num_segments = size("schedule") - 1
    segment = (
        least(size(F.filter("demand", lambda integral: integral < area)), num_segments)
        - 1
    )
    remainder = (area - col("demand")[segment]) * num_segments
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve intercept * x + slope * x^2 / 2 = remainder, in a form that is also valid when the slope is 0.
    fraction = (
        2
        * remainder
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * remainder, lit(0.0)))
        )
    )
    return (segment + fraction) / num_segments
