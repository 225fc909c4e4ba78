"""Predefined corpus jobs. Each takes a Spark session and a data directory, and reads its input tables in full."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from keyfold.llm import (
    curriculum,
    decontamination,
    html_text,
    quality,
    repeats,
    sharding,
    simhash,
    top_products,
)
from keyfold.llm.secret_examples import generate_synthetic_examples
from keyfold.llm.secret_scan import BASE_PATTERNS, TAGGED, fit_tagger, scan_secrets
from keyfold.llm.spread import encode_utf8
from keyfold.llm.surrogates import replace_personal_data
from keyfold.sources.folders import escape_glob

QUALITY_THRESHOLD = 0.3
SHARDS = 16
SHARD_DIMENSIONS = ("n_chars", "lang", "source")
# Assigned to sources round-robin. Mean weights over training are 3 (decreasing), 1 (increasing) and 2 (constant).
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))

SURROGATE_KEY_SETTING = "spark.keyfold.surrogates.secret"
# Anyone who knows the key can test guesses against the output, so set your own for real data.
_EXAMPLE_SURROGATE_KEY = "keyfold example key"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    return quality.fit_quality_model(
        docs, load(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = load(spark, data_dir, "documents")
    score = quality.quality_score(
        spark, train_quality_model(spark, docs, data_dir), "text"
    )
    scored_docs = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values and count the replacements."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _EXAMPLE_SURROGATE_KEY)
    return replace_personal_data(
        load(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = html_text.extract_pages(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base patterns' full-match spans."""
    docs = load(spark, data_dir, "documents")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(
        docs, fit_tagger(generate_synthetic_examples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *map(count_matches, BASE_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != TAGGED)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document; return per-document counts and a digest of the rest."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return repeats.remove_repeats(load(spark, data_dir, "documents"), 50).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of roughly equal byte size."""
    docs = load(spark, data_dir, "documents")
    checksum = crc32(encode_utf8("text")).alias("text_crc32")
    assignments = sharding.assign_shards(
        docs, SHARD_DIMENSIONS, shards=SHARDS, carry=[checksum]
    )
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, 10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target, word count sampled into the training sequence, and step range."""
    docs = load(spark, data_dir, "documents")
    training_sequence = curriculum.build_training_sequence(
        docs,
        curriculum.assign_schedules_round_robin(docs, SCHEDULES),
        budget=1.5,
        max_epochs=2,
    )
    doc_stats = training_sequence.groupBy(
        "document", "doc_id", "size", "source_size", "target"
    ).agg(
        (col("size") * count("step")).alias("taken"),
        F.min("position").alias("first_position"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    return doc_stats.drop("document")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each embedding whose id is a multiple of 100."""
    vectors = load(spark, data_dir, "embeddings").withColumn(
        "embedding", top_products.quantize("embedding", 1024)
    )
    return top_products.top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, 10
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
