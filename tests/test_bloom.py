import pytest

from keyfold.operators.bloom import BloomFilter
from tests.helpers import sorted_values


@pytest.fixture
def rows(spark):
    return spark.range(60_000).selectExpr(
        "id", "CAST(id % 7 AS STRING) AS `team.name`", "id / 2 AS score"
    )


@pytest.mark.parametrize("limit", [1 << 30, 0], ids=["broadcast", "joined"])
def test_filter_at_capacity_has_no_false_negatives_and_under_one_percent_false_positives(
    rows, configure, limit
):
    configure("spark.keyfold.maxBroadcastBytes", str(limit))
    marked_df = BloomFilter(rows.filter("id < 20000").select("id"), 20_000).mark(
        rows, ["id"], "passes"
    )
    matched_ids = sorted_values(marked_df.filter("passes"), "id")
    assert (
        matched_ids[:20_000] == list(range(20_000)) and len(matched_ids) - 20_000 < 400
    )
