"""Compare every job with an exact result to the Python reference model, on edge-case and empty tables."""

import pytest

from keyfold.errors import MissingKeyError
from keyfold.queries import merges
from keyfold.queries.runner import find_jobs
from tests.model import results
from tests.model.data import assert_rows_equal

JOBS_REQUIRING_KEYS = [merges.type_and_dedupe, merges.compact_raw]
EXACT_JOBS = [
    job
    for name, job in find_jobs().items()
    if hasattr(results, name) and job not in JOBS_REQUIRING_KEYS
]


@pytest.fixture(scope="module", params=["odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(start_jobs, data):
    return start_jobs(data.folder)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_model(running, data, job):
    assert_rows_equal(running[job].result(), getattr(results, job.__name__)(data))


@pytest.mark.parametrize(
    "large_from", [0, 1 << 30], ids=["as a large table", "as a small table"]
)
@pytest.mark.parametrize("merge", JOBS_REQUIRING_KEYS)
def test_merge_matches_reference_model(
    spark, odd_keyed_data, merge, large_from, monkeypatch
):
    monkeypatch.setattr("keyfold.plans.merge.LARGE_TABLE_BYTES", large_from)
    assert_rows_equal(
        merge(spark, odd_keyed_data.folder),
        getattr(results, merge.__name__)(odd_keyed_data),
    )


def test_merge_raises_with_missing_key_count(spark, odd_data):
    with pytest.raises(MissingKeyError) as exc_info:
        merges.type_and_dedupe(spark, odd_data.folder)
    assert exc_info.value.count == sum(
        record.pending and not record.keyed for record in odd_data.raw
    )
