import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyfold.llm.repeats import assign_blocks, remove_repeats
from keyfold.llm.suffixes import build_suffix_array
from tests.llm.brute_force import without_repeats
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def assert_matches_brute_force(docs, length=50):
    actual = [
        (
            row["doc_id"],
            [(span["start"], span["end"]) for span in row["spans"]],
            row["kept"],
        )
        for row in collect_dicts(remove_repeats(docs, length))
    ]
    expected = without_repeats(
        [(row["doc_id"], row["text"]) for row in collect_dicts(docs)], length
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@given(st.lists(st.sampled_from([1, 2, 70_000]), max_size=60), st.integers(1, 20))
def test_suffixes_are_sorted_and_bucketed_by_prefix(symbols, depth):
    suffix_array, bucket_pointers = build_suffix_array(
        np.array(symbols, np.int64), depth
    )
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )
    assert [prefixes.index(prefix) for prefix in prefixes] == list(
        bucket_pointers[suffix_array]
    )


def test_handles_shared_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(0, 60)
    original = generate_text(1, 300)
    texts = [
        f"{generate_text(n, 30)} {passage[: 40 + n]} {generate_text(-n, 30)}"
        for n in range(2, 40)
    ]
    texts += [
        original,
        original,
        original.replace("an", "on", 5),
        passage[:49],
        passage[:50],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_text(50, 40) * 3,
        "ab" * 100,
        "ba" * 25,
        generate_text(51, 60_000),
        generate_text(51, 50_000)[1000:],
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    assert_matches_brute_force(
        with_clashing_columns(make_documents_df(spark, texts, ids))
    )


def test_matches_do_not_cross_document_boundaries(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    text = generate_text(0, 30)[:70]
    assert_matches_brute_force(
        make_documents_df(spark, [text[:35], text[35:], text, text, text])
    )


@pytest.mark.parametrize("length", [8, 13, 50])
def test_handles_small_alphabet_with_many_overlapping_matches(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [length, 3], k=rng.randrange(400)))
        for _ in range(120)
    ]
    assert_matches_brute_force(make_documents_df(spark, texts), length)


def test_handles_boilerplate_line_in_varying_contexts(spark):
    line = "Released under the very common licence."
    assert_matches_brute_force(
        make_documents_df(
            spark,
            [
                f"{generate_text(n, 4, 30)} {line} {generate_text(-n, 4, 30)}"
                for n in range(1, 600)
            ],
        )
    )


def test_rows_with_same_id_are_not_deduplicated_and_null_ids_sort_last(spark):
    assert_matches_brute_force(
        make_documents_df(
            spark,
            [generate_text(0, 40)] * 4 + [generate_text(1, 40)] * 2,
            [3, 3, None, 7, None, None],
        )
    )


def test_tables_without_text(spark):
    assert_matches_brute_force(make_documents_df(spark, []))
    assert_matches_brute_force(make_documents_df(spark, [None, ""]))


def test_null_ids_and_duplicate_rows_do_not_skew_blocks(spark):
    passage = generate_text("shared", 20)
    rows = [(n, f"{generate_text(n, 15)} {passage * (n % 2)}") for n in range(200)]
    rows += [
        (None, f"{generate_text(-n, 15)} {passage * (n % 2)}") for n in range(100, 300)
    ]
    rows += [(50, f"{generate_text(60, 15)} {passage}")] * 203
    docs = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )

    blocks = collect_dicts(
        assign_blocks(docs.select("doc_id", "text"), 8).groupBy("block").sum("copies")
    )
    assert (
        len(blocks) == 8
        and max(block["sum(copies)"] for block in blocks) < len(rows) / 5
    )
    assert_matches_brute_force(docs)
