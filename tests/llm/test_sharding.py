import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_micros,
)

from keyfold.llm.sharding import assign_shards, shard_documents
from keyfold.llm.spread import (
    row_digest,
    salted_left_join,
    join_documents,
    with_exclusive_prefix_sum,
)
from keyfold.runtime import materialize, create_local_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_dicts,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def shard_sizes(manifest):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    slots, sizes = defaultdict(list), Counter()
    for row in manifest:
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_shards_are_balanced_despite_skewed_duplicates_from_one_source(spark):
    texts = [
        generate_text(0 if n % 3 == 0 else n // 2, 5 + (n % 3 and n // 2) % 20)
        for n in range(1500)
    ] + EDGE_CASE_TEXTS[:5]
    sources = [
        "hot" if n % 3 == 0 else [None, "a", "b", "c"][n % 4] for n in range(len(texts))
    ]
    manifest = collect_dicts(
        assign_shards(
            make_documents_df(spark, texts, None, sources),
            ["n_chars", "source", "lang"],
            shards=7,
        )
    )
    sizes = shard_sizes(manifest)
    max_doc_size = max(row["size"] for row in manifest)
    assert len(manifest) == len(texts) and set(sizes) == set(range(7))
    assert all(
        abs(size - sizes.total() / 7) <= 2 * max_doc_size for size in sizes.values()
    )
    shards_per_text = Counter(
        text for text, _ in {(texts[row["doc_id"]], row["shard"]) for row in manifest}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [texts[0]]


def test_shards_match_weighted_median_splits_on_widest_dimension(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{n}" + "." * rng.randrange(30), rng.random(), 1000 * rng.random())
        for n in range(400)
    ]
    extents = {
        axis: max(row[axis] for row in rows) - min(row[axis] for row in rows)
        for axis in (2, 3)
    }
    total_bytes = sum(len(row[1]) + 1 for row in rows)

    def build_kd_leaves(node, depth):
        if not depth:
            return [{row[0] for row in node}]
        axis = max(
            extents,
            key=lambda x: (max(row[x] for row in node) - min(row[x] for row in node))
            / extents[x],
        )
        node = sorted(node, key=lambda row: row[axis])
        sizes = [len(row[1]) + 1 for row in node]
        split_index = sum(
            sum(sizes[:i]) + size / 2 < sum(sizes) / 2 for i, size in enumerate(sizes)
        )
        return build_kd_leaves(node[:split_index], depth - 1) + build_kd_leaves(
            node[split_index:], depth - 1
        )

    docs = create_local_df(spark, rows, "doc_id long, text string, x double, y double")
    manifest = collect_dicts(
        assign_shards(docs, ["x", "y"], target_bytes=total_bytes // 4 + 1)
    )
    assert [
        {row["doc_id"] for row in manifest if row["shard"] == shard}
        for shard in range(4)
    ] == build_kd_leaves(rows, 2)


def test_preserves_rows_and_order_with_duplicates_null_ids_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, "same", "same", "other"],
            [*range(1, 7), 8, 8, None],
        )
    )
    sharded_rows = collect_dicts(
        shard_documents(docs, ["n_chars"], shards=2, order=[-col("doc_id")])
    )
    assert [(row["shard"], row["slot"]) for row in sharded_rows] == [
        *((0, slot) for slot in range(8)),
        (1, 0),
    ]
    assert [row["doc_id"] for row in sharded_rows] == [None, 8, 8, 5, 4, 3, 2, 1, 6]
    assert {row["size"] for row in sharded_rows} == {"extra"}


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_rows_differing_by_one_microsecond_stay_distinct(spark, kind):
    timestamps_df = spark.range(3).select(
        timestamp_micros("id").cast(kind).alias("fetched_at")
    )
    docs = timestamps_df.selectExpr("1L AS doc_id", "'same' AS text", "fetched_at")
    sharded_rows = collect_dicts(shard_documents(docs, ["text"], shards=1))
    assert sorted(row["fetched_at"].microsecond for row in sharded_rows) == [0, 1, 2]


def test_slot_order_does_not_affect_shard_assignment_of_skewed_group(spark):
    docs = make_documents_df(spark, ["same"] * 40)
    asc_df, desc_df = (
        assign_shards(docs, ["n_chars"], shards=2, order=[sign * col("doc_id")])
        for sign in (1, -1)
    )
    assert collect_by_id(asc_df, "shard") == collect_by_id(desc_df, "shard")


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicates_are_split_evenly_and_independently_of_partitioning(spark, doc_id):
    docs = spark.range(2000).select(
        lit(doc_id).cast("long").alias("doc_id"), lit("same").alias("text"), "id"
    )
    options = {"shards": 4, "order": [col("id")], "carry": [col("id")]}
    for num_partitions in (2, 5):
        manifest = collect_dicts(
            assign_shards(docs.repartition(num_partitions), ["text"], **options)
        )
        assert {row["id"]: (row["shard"], row["slot"]) for row in manifest} == {
            n: divmod(n, 500) for n in range(2000)
        }


def test_handles_empty_input_and_rejects_conflicting_options(spark):
    assert (
        assign_shards(make_documents_df(spark, []), ["n_chars"], shards=2).collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(
            make_documents_df(spark, []), ["n_chars"], shards=2, target_bytes=10
        )


def test_join_documents_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids = [7] * 900 + list(range(100, 200))
    docs = with_clashing_columns(
        make_documents_df(spark, [f"text {n}" for n in ids], ids)
    )
    plan = materialize(
        docs.select(
            row_digest().alias("digest"),
            "doc_id",
            monotonically_increasing_id().alias("at"),
        )
    )
    joined_rows = collect_dicts(
        join_documents(plan, docs, "digest").select(
            "doc_id", "doc.text", spark_partition_id()
        )
    )
    doc_ids, texts, partition_ids = zip(
        *(row.values() for row in joined_rows), strict=True
    )
    assert sorted(doc_ids) == ids and list(texts) == [f"text {n}" for n in doc_ids]
    assert max(Counter(partition_ids).values()) < 300


def test_prefix_sum_and_salted_join_handle_hot_and_null_keys(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN 'rare' ELSE 'hot' END AS key"
    )
    summed_df = with_exclusive_prefix_sum(df, "total", col("id"), ["id"], ["key"], 3)
    lookup_df = create_local_df(
        spark, [(None, "none"), ("hot", "many")], "key string, name string"
    )
    totals = Counter()
    for row in sorted(
        collect_dicts(salted_left_join(summed_df, lookup_df, ["key"], ["id"])),
        key=lambda row: row["id"],
    ):
        assert (row["total"], row["name"]) == (
            totals[row["key"]],
            {None: "none", "hot": "many"}.get(row["key"]),
        )
        totals[row["key"]] += row["id"]
    assert totals.total() == sum(range(3000))
