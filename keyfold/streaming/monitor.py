"""Stream monitoring: a typed change log of every record version, and hourly error counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from keyfold.columns import RECORD_COLUMNS, quoted
from keyfold.operators.quality import hourly_error_counts
from keyfold.operators.records import get_field_parser
from keyfold.runtime import create_local_df
from keyfold.sources.folders import Folder, escape_glob
from keyfold.spec import StreamSpec
from keyfold.streaming.inbox import StreamRun


def log_typed_records(
    stream_df: DataFrame, spec: StreamSpec, run: StreamRun, path: str
) -> tuple[DataFrame, DataFrame]:
    """Append each record's typed row, passthrough columns and `is_tombstone` flag to a Parquet log at `path`.

    Malformed records are written with their payload to a separate partition of the same sink, so a
    single commit writes both outputs exactly once.

    Returns:
        The change log and the malformed records, as of the end of the run.
    """
    parser = get_field_parser(spec)
    passthrough_cols = [
        quoted(name) for name in stream_df.columns if name not in RECORD_COLUMNS
    ]
    typed_df = parser(stream_df).select(
        *parser.typed_row,
        *passthrough_cols,
        parser.is_tombstone.alias("is_tombstone"),
        when(~parser.is_readable, col("_data")).alias("_unreadable"),
        when(parser.is_readable, "changes").otherwise("unreadable").alias("_output"),
    )
    run.follow(
        run.start(typed_df.writeStream.format("parquet").partitionBy("_output"), path)
    )
    log_df = stream_df.sparkSession.read.schema(typed_df.schema).parquet(
        escape_glob(path)
    )
    changes_df = log_df.filter("_output = 'changes'").drop("_unreadable", "_output")
    malformed_df = log_df.filter("_output = 'unreadable'").withColumnRenamed(
        "_unreadable", "_data"
    )
    return changes_df, malformed_df.select(*RECORD_COLUMNS, *passthrough_cols)


def count_errors_by_hour(
    stream_df: DataFrame, spec: StreamSpec, run: StreamRun
) -> DataFrame:
    """Run `hourly_error_counts` as a streaming aggregation and return the counts as of the end of the run.

    Records can arrive arbitrarily late, so no hour is ever evicted from the state store. The state is
    one small row per hour, persisted in the checkpoint. Other sessions can read it with Spark's
    `statestore` source while the query is running.
    """
    spark = stream_df.sparkSession
    counts_df = hourly_error_counts(stream_df, spec)
    run.follow(run.start(counts_df.writeStream.outputMode("update").format("noop")))
    if not Folder(spark, run.checkpoint).first_match("commits/[0-9]*"):
        return create_local_df(spark, [], counts_df.schema)
    # The state store keeps the counters in order but names them all "count"; the cast renames them by position.
    state_df = spark.read.format("statestore").load(run.checkpoint)
    renamed_df = state_df.select(
        col("key").cast(counts_df.schema[:1]), col("value").cast(counts_df.schema[1:])
    )
    return renamed_df.select("key.*", "value.*")
