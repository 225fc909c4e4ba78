"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from keyfold import current_rows
from keyfold.operators import (
    audits,
    history,
    keys,
    quality,
    records,
    sketches,
    versions,
)
from keyfold.operators.winners import get_winner_selector
from keyfold.queries.inputs import USERS, scan
from keyfold.runtime import materialize
from tests.helpers import make_raw_df, make_record

SINGLE_PASS_JOBS = [
    records.type_batch,
    keys.count_missing_keys,
    audits.cursor_conflicts,
    audits.compare_null_cursor_order,
    audits.hot_keys,
    quality.cast_error_details,
    quality.daily_field_quality,
    quality.hourly_error_counts,
    sketches.approx_distinct_keys,
    sketches.approx_lag_quantiles,
]


@pytest.fixture
def raw(spark, sample_data):
    return scan(spark, sample_data.folder, "users_raw")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("operator", SINGLE_PASS_JOBS)
def test_reports_scan_and_parse_once_in_the_jvm(raw, plan_of, operator):
    plan = plan_of(operator(raw, USERS))
    assert count_operators(plan, "Scan") == 1
    # The second occurrence is in a branch evaluated only for payloads with high-precision numbers.
    assert plan.count("parseJson") <= 2
    assert not re.search("BatchEvalPython|Pandas|CartesianProduct|NestedLoop", plan)
    assert (
        count_operators(plan, "ArrowEvalPython")
        == plan.count("read_outsized(_in_doubt")
        == 1
    )


def test_merge_partially_deduplicates_before_single_shuffle(
    spark, raw, sample_data, plan_of
):
    selector = get_winner_selector(USERS)
    final_df = scan(spark, sample_data.folder, "users_stored")
    plan = plan_of(
        selector.winners(selector.from_raw(raw).union(selector.from_final(final_df)))
    )
    assert count_operators(plan, "Exchange") == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_compaction_does_not_rank_payloads_before_join(
    spark, raw, sample_data, plan_of
):
    selector = get_winner_selector(USERS)
    final_df = scan(spark, sample_data.folder, "users_stored")
    plan = plan_of(
        selector.records_named_by(materialize(selector.from_final(final_df)), raw)
    )
    _, raw_side, winners_side = re.split(r"\n\(\d+\) Scan", plan)
    assert "Aggregate" not in plan and "Window" not in raw_side
    assert "_data" not in re.search("ReadSchema: .*", winners_side)[0]


def test_superseded_versions_are_not_cast(raw, plan_of):
    before_shuffle, after_shuffle = re.split(
        r"\n\(\d+\) Exchange", plan_of(current_rows(raw, USERS))
    )
    assert "address" not in before_shuffle and "address" in after_shuffle


def test_scan_uses_predicate_pushdown_and_column_pruning(raw, plan_of):
    plan = plan_of(keys.count_missing_keys(raw, USERS))
    assert "PushedFilters: [IsNull(_loaded_at)]" in plan
    assert "ReadSchema: struct<_data:string,_loaded_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("operator", [versions.rank_versions, history.field_changes])
def test_key_versions_are_partitioned_by_slice(raw, plan_of, operator):
    plan = plan_of(operator(raw, USERS))
    assert "_slice" in re.findall(r"hashpartitioning\(.*", plan)[-1]
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_merge_selects_batch_without_parsing_loaded_payloads(spark, warehouse):
    tables = warehouse.stream(USERS).create()
    loaded_record = make_record("settled", 1, 1, loaded=2, _deleted_at=None)
    tables.raw.append(
        make_raw_df(
            spark,
            [
                loaded_record,
                make_record("delete", 2, 1, loaded=2, deleted=True),
                make_record("new", 3, 1),
            ],
        )
    )
    batch_df = tables.batch_files(tables.raw.snapshot()).rows
    assert sorted(row._raw_id for row in batch_df.collect()) == ["delete", "new"]
