"""Low-cost estimates for sizing and prefiltering: distinct keys, lag quantiles, affected keys and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from keyfold.columns import extracted_day
from keyfold.operators.bloom import BloomFilter
from keyfold.operators.records import get_field_parser, select_pending
from keyfold.spec import StreamSpec

# 2^14 HyperLogLog registers give a standard error of 0.8% at 16 kB per sketch.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.04%, and only returns values from its input.
_KLL_SIZE = 8192


def distinct_sketch(*columns: Column) -> Column:
    """Aggregate distinct tuples into a mergeable HyperLogLog sketch, skipping rows whose first column is null."""
    return hll_sketch_agg(
        when(columns[0].isNotNull(), xxhash64(*columns)), _HLL_LOG_REGISTERS
    )


def approx_distinct_keys(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return each day's count of `records` with a valid key, and estimated daily and cumulative distinct keys.

    The running total merges one sketch per day, so the data is read once and keys are not shuffled.
    """
    parser = get_field_parser(spec, spec.key)
    running_sketch = hll_union_agg("_keys").over(Window.orderBy("extracted_day"))
    return (
        parser(records)
        .filter(parser.is_keyed)
        .groupBy(extracted_day())
        .agg(
            count("*").alias("records"),
            distinct_sketch(*parser.value.values()).alias("_keys"),
        )
        .withColumns(
            {
                "day_ids": hll_sketch_estimate("_keys"),
                "total_ids": hll_sketch_estimate(running_sketch),
            }
        )
        .drop("_keys")
    )


def approx_lag_quantiles(
    records: DataFrame, spec: StreamSpec, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return daily approximate percentiles and exact maximum of lag (extraction time - cursor), in microseconds."""
    parser = get_field_parser(spec, [spec.cursor])
    lag_seconds = (col("_extracted_at") - parser.value[spec.cursor]).cast(
        "decimal(20,6)"
    )
    quantile_columns = [
        kll_sketch_get_quantile_bigint("_lags", lit(percentile / 100)).alias(
            f"p{percentile}_lag_us"
        )
        for percentile in percentiles
    ]
    return (
        parser(records)
        .select(extracted_day(), (lag_seconds * 1_000_000).cast("bigint").alias("_lag"))
        .filter("_lag IS NOT NULL")
        .groupBy("extracted_day")
        .agg(
            count("*").alias("records"),
            kll_sketch_agg_bigint("_lag", _KLL_SIZE).alias("_lags"),
            F.max("_lag").alias("max_lag_us"),
        )
        .select("extracted_day", "records", *quantile_columns, "max_lag_us")
    )


def flag_maybe_touched(df: DataFrame, raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Add `maybe_touched`, which is false only if no pending record has the row's key. `df` needs the key columns."""
    pending = select_pending(raw)
    parser = get_field_parser(spec, spec.key)
    pending_keys = parser(pending).filter(parser.is_keyed).select(parser.columns)
    return BloomFilter(pending_keys, pending.count()).mark(
        df, spec.key, "maybe_touched"
    )


def is_sampled(key_columns: list[Column | str], fraction: float, seed: int) -> Column:
    """Return whether a key is in the sample. Deterministic across runs: the hash uses only the key and seed."""
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(
        1 << 53
    )
    return uniform_hash < fraction


def sample_key_histories(
    records: DataFrame, spec: StreamSpec, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample about `fraction` of the keys and return all of their records unchanged."""
    parser = get_field_parser(spec, spec.key)
    in_sample = parser.is_keyed & is_sampled(
        list(parser.value.values()), fraction, seed
    )
    return parser(records).filter(in_sample).select(records.columns)


def count_records_per_key(
    records: DataFrame, spec: StreamSpec, count_col: str = "records"
) -> DataFrame:
    """Count the records of each key."""
    parser = get_field_parser(spec, spec.key)
    return (
        parser(records)
        .filter(parser.is_keyed)
        .groupBy(parser.columns)
        .agg(count("*").alias(count_col))
    )
