"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input schema, including
extra columns. All stages accept an empty DataFrame, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
)

from keyfold.llm import curriculum, decontamination, quality, queries, sharding, simhash
from keyfold.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by nearest-neighbour quality score. Null is scored as empty text; without labels all rows are kept."""
    return quality.filter_by_quality(
        docs,
        queries.train_quality_model(spark, docs, sf_dir),
        queries.QUALITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item's word 10-gram, or an entire shorter item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.load(spark, sf_dir, "benchmark"), 10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by curriculum, in training order. Null counts as a source; texts with no words are dropped."""
    schedules = curriculum.assign_schedules_round_robin(docs, queries.SCHEDULES)
    return curriculum.mix_documents(docs, schedules, budget=1.5, max_epochs=2)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and a `slot` to every row, including duplicates. Slots preserve the stored row order."""
    # Spark pads part-file numbers to five digits only, so sort by name length before name.
    file_name = input_file_name()
    storage_order = [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    return sharding.shard_documents(
        docs, queries.SHARD_DIMENSIONS, shards=queries.SHARDS, order=storage_order
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
