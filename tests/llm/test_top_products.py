import numpy as np
import pytest

from keyfold.llm.top_products import (
    Vectors,
    quantize,
    search_top_k,
    top_inner_products,
    drop_excess_duplicates,
)
from keyfold.runtime import create_local_df
from tests.llm.helpers import collect_by_id, collect_dicts, with_clashing_columns


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        products = (
            (sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates
            if n != query_id
        )
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), n) for score, n in products
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


def vectors(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<long>")


def sample(distribution, count=4000):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(count, 12))
    if distribution == "varied lengths":
        return (100 * noise * rng.lognormal(size=(count, 1))).astype(np.int64)
    if distribution == "tight clusters":
        points = rng.normal(size=(20, 12))[np.arange(count) % 20] + 0.03 * noise
        return (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
            np.int64
        )
    return rng.integers(-1, 2, (count, 3))


@pytest.mark.parametrize(
    ("shape", "most_verified"),
    [("varied lengths", 0.2), ("tight clusters", 0.25), ("ties", 1)],
)
def test_pruning_skips_inner_products_and_matches_brute_force(shape, most_verified):
    values = sample(shape)
    candidates = Vectors.of(np.arange(len(values)), values)
    top_k = search_top_k(
        candidates.take(slice(0, 60)), candidates, 10, exclude_self=True
    )
    rows = list(enumerate(values.tolist()))
    expected = [
        (query_id, n, score)
        for query_id, _, n, score in brute_force(rows[:60], rows, 10)
    ]
    assert [tuple(row.values()) for row in top_k.as_table().to_pylist()] == expected
    assert top_k.verified <= most_verified * 60 * len(values)


def test_matches_brute_force_across_blocks_and_shards_with_duplicates_and_edge_cases(
    spark,
):
    rows = [
        (n, vector if n % 3 else [5] * 12)
        for n, vector in enumerate(sample("varied lengths", 300).tolist())
    ]
    rows += [
        (300, []),
        (301, [0] * 12),
        (302, [-7]),
        (303, [2**40] * 12),
        (304, [2**40 + 1] * 12),
        (305, [2**45 + 1]),
    ]
    invalid_rows = [(None, [1]), (400, None), (401, [1, None])]
    queries = vectors(spark, rows[250:] * 2 + invalid_rows)
    candidates = vectors(spark, rows + rows[:5] + invalid_rows)
    result = top_inner_products(
        queries, with_clashing_columns(candidates), 10, task_values=200
    )
    assert sorted(tuple(row.values()) for row in collect_dicts(result)) == list(
        brute_force(rows[250:], rows + rows[:5], 10)
    )


def test_heavily_duplicated_candidate_is_ranked_up_to_k_times(spark):
    distinct_rows = list(enumerate(sample("varied lengths", 200).tolist()))
    rows = (
        distinct_rows
        + [(7, [900] * 12)] * 300
        + [(7, vector[::-1]) for _, vector in distinct_rows[:100]]
    )
    assert (
        drop_excess_duplicates(vectors(spark, rows).toDF("id", "vector"), 10).count()
        == 310
    )
    result = top_inner_products(
        vectors(spark, distinct_rows[:20]), vectors(spark, rows), 10
    )
    assert sorted(tuple(row.values()) for row in collect_dicts(result)) == list(
        brute_force(distinct_rows[:20], rows, 10)
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = vectors(spark, [(1, [1, 2]), (2, [-3, 1])])
    empty_df = vectors(spark, [])
    assert sorted(map(tuple, top_inner_products(df, df).collect())) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert (
        top_inner_products(df, empty_df).collect()
        == top_inner_products(empty_df, df).collect()
        == []
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = enumerate(
        [[0.5, -0.0001], None, [1.0, None], [float("nan")], [float("-inf")], [3e38]]
    )
    floats_df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    quantized = collect_by_id(
        floats_df.withColumn("embedding", quantize("embedding", 1024)),
        "embedding",
        "vec_id",
    )
    assert quantized == {
        0: [512, -1],
        1: None,
        2: None,
        3: None,
        4: None,
        5: [2**63 - 1],
    }
