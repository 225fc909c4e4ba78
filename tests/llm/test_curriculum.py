from collections import Counter

import pytest

from keyfold.llm.curriculum import (
    mix_documents,
    plan_mix,
    assign_schedules_round_robin,
    build_training_sequence,
)
from keyfold.runtime import MAX_BROADCAST_SETTING, create_local_df
from tests.llm.brute_force import source_targets
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_dicts,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def make_schedules_df(spark, rows):
    return create_local_df(spark, rows, "source string, schedule array<double>")


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(
    spark, configure
):
    names = ["Z", "a", "hot", "tiny", "wordless", "Ｚ", "😀", None]
    sources = [
        "hot" if n % 2 else ("Z", "a", "a", "Ｚ", "😀", None, None)[n % 7]
        for n in range(600)
    ]
    texts = [generate_text(n, n % 40) for n in range(600)] + EDGE_CASE_TEXTS[:5]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, None, sources + ["wordless"] * 3 + ["tiny"] * 2)
    )
    schedules = assign_schedules_round_robin(docs, [(4, 2), (1,), (0, 4, 0)])
    plan = collect_dicts(plan_mix(docs, schedules, carry=[docs.source]))

    sizes = Counter(dict.fromkeys(names, 0))
    sampled_sizes = Counter()
    for row in plan:
        assert (
            row["size"] == len((texts[row["doc_id"]] or "").encode().split())
            and len(row["positions"]) <= 2
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * len(row["positions"])
    targets = source_targets(
        sizes, {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    )
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert all(abs(sampled_sizes[name] - targets[name]) <= 20 for name in names)

    configure(MAX_BROADCAST_SETTING, "0")
    assert collect_by_id(plan_mix(docs.repartition(5), schedules), "positions") == {
        row["doc_id"]: row["positions"] for row in plan
    }


def test_cumulative_source_counts_match_schedule_integral(spark):
    docs = make_documents_df(
        spark,
        [generate_text(n, 10) for n in range(900)],
        None,
        ["early", "late", "middle"] * 300,
    )
    schedules = make_schedules_df(
        spark,
        [
            ("early", [2.0, 0.0]),
            ("late", [0.0, 2.0]),
            ("middle", [0.0, 0.0, 4.0, 0.0, 0.0]),
        ],
    )
    mix = collect_dicts(mix_documents(docs, schedules, "position", budget=1.0))
    assert [row["position"] for row in mix] == sorted(row["position"] for row in mix)
    for progress, middle_share in ((0.2, 0), (0.375, 0.125), (0.5, 0.5), (0.9, 1)):
        counts = Counter(row["source"] for row in mix if row["position"] < progress)
        expected_shares = {
            "early": 2 * progress - progress**2,
            "late": progress**2,
            "middle": middle_share,
        }
        assert all(
            abs(counts[source] - 300 * share) <= 1
            for source, share in expected_shares.items()
        )


def test_counts_duplicate_rows_separately_and_excludes_unscheduled_sources(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark, ["a b", "a b", "c", "d"], [1, 1, None, 2], ["x", "x", "x", "y"]
        )
    )
    mix = mix_documents(docs, make_schedules_df(spark, [("x", [1.0])]), budget=5.0)
    assert mix.columns == docs.columns and Counter(
        row["doc_id"] for row in collect_dicts(mix)
    ) == {1: 4, None: 2}


def test_steps_match_mix_order_with_ties_and_duplicate_rows(spark):
    # Sources x and y have the same sizes and schedule, so all of their positions tie.
    texts = ["a b", "a b", "c d", "e f", "g h", "i j", None, "k"]
    ids = [1, 1, None, 2, 3, 4, 5, 6]
    docs = with_clashing_columns(make_documents_df(spark, texts, ids, list("xxxyyyyz")))
    schedules = make_schedules_df(spark, [("x", [1.0]), ("y", [1.0])])
    sequence = collect_dicts(
        build_training_sequence(docs.repartition(5), schedules, budget=5.0)
    )
    mix_order = [
        (row["doc_id"], row["at"])
        for row in collect_dicts(mix_documents(docs, schedules, "at", budget=5.0))
    ]
    samples_by_step = {
        row["step"]: (row["doc_id"], row["position"])
        for row in sequence
        if row["step"] is not None
    }
    assert samples_by_step == dict(enumerate(mix_order))
    assert sorted(row["doc_id"] for row in sequence if row["step"] is None) == [5, 6]
    assert (
        sorted(Counter(row["document"] for row in sequence).values())
        == [1] * 2 + [2] * 6
    )
    assert (
        build_training_sequence(make_documents_df(spark, []), schedules).collect() == []
    )


def test_handles_empty_table_and_rejects_negative_weight(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        plan_mix(empty_df, assign_schedules_round_robin(empty_df, [(1,)])).collect()
        == []
    )
    with pytest.raises(Exception, match="not negative"):
        plan_mix(
            make_documents_df(spark, ["a"]),
            make_schedules_df(spark, [("web", [1.0, -1.0])]),
        )
