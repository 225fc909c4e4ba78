import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from keyfold.functions import casts, dates
from keyfold.functions.ids import sequenced_id
from tests.helpers import evaluate
from tests.model import values

COMMON_DATE_CASES = {
    "Feb 12 2024 9pm": "2024-02-12T21:00",
    "Monday, the 5th of January 2024": "2024-01-05",
    "Sept. 3, 2021 at 12:05 a.m.": "2021-09-03T00:05",
    "12 pm on 1 May 2024": "2024-05-01T12:00",
    "5-Jan-24": "2024-01-05",
    "05JAN2024": "2024-01-05",
    "Jan 5 '99": "1999-01-05",
    "2024.01.05": "2024-01-05",
    "2024-1-5 7:08": "2024-01-05T07:08",
    "01/02/2024": "2024-01-02",
    "13/02/2024": "2024-02-13",
    "20240105": "2024-01-05",
    "20240105T101500Z": "2024-01-05T10:15",
    "2024-01-05T10:15+0530": "2024-01-05T04:45",
    "2024-01-05 10:15:00.123456789-08": "2024-01-05T18:15:00.123456",
    "Fri, 05 Jan 2024 10:15:00 EST": "2024-01-05T15:15",
    "Fri Jan  5 10:15:00 UTC 2024": "2024-01-05T10:15",
    "Fri Jan 05 2024 10:15:00 GMT+0100 (Central European Time)": "2024-01-05T09:15",
    "March 10, 2024 2:30 AM": "2024-03-10T02:30",
}
INVALID_DATES = [
    *"yesterday 2024 18:54:04 1706263921 -2024-01-21T20:41:38Z n/a 2023-02-29 13/13/2024 0000-01-01 1.2.3".split(),
    *(
        "",
        " ",
        "January 2024",
        "Jan Feb 2024",
        "5 Jan 2024 25:00",
        "5 Jan 2024 13pm",
        "5 Jan 2024 or so",
    ),
    *(
        "5 Jan 2024 10:15 XYZ",
        "5 Jan 2024 10:15 11:15",
        "5 Mayhem 2024",
        "2024-01-05 10:61",
    ),
    None,
]


def generate_random_strings(tokens, count=4000):
    rng = random.Random(0)
    return {"".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(count)}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("cast", "model"),
    [
        (casts.to_integer, values.integer),
        (
            lambda text: casts.to_integer(text, "truncate"),
            lambda text: values.integer(text, True),
        ),
        (casts.to_number, values.number),
        (casts.to_boolean, values.boolean),
    ],
)
def test_casts_match_reference_model_on_random_strings(
    spark, cast, model, ansi, configure
):
    texts = generate_random_strings(
        [*"0019+-..eE \t\n\x00fdtN", "922337203685477580", "7", "8", "On", "٤"]
    )
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate(spark, cast, texts) == {text: model(text) for text in texts}


def test_iso_timestamp_matches_reference_model_on_date_time_and_offset_combinations(
    spark,
):
    texts = [
        f"{date}{time}{zone}"
        for date in (
            "2024-03-10",
            " 2024-02-29",
            "2023-02-29",
            "0001-01-01",
            "0000-12-31",
            "9999-12-31",
            "+2024-01-01",
        )
        for time in (
            "",
            "T02:30:00",
            " 23:59:59.9999999",
            "T24:00:00",
            "T00:00:60",
            "T10:00",
            "T10:00:00.",
            "T",
        )
        for zone in (
            "",
            "Z",
            "Z\n",
            "ZZ",
            " Z",
            "+05:30",
            "-00:30 ",
            "+23:59",
            "+24:00",
            "-05:60",
            "+05",
        )
    ]
    assert evaluate(spark, dates.iso_timestamp, texts) == {
        text: values.timestamp(text) for text in texts
    }


def test_to_decimal_preserves_digits_beyond_double_precision(spark):
    expected = {
        "1.0000000000000001": Decimal("1.0000000000000001"),
        "1e4": None,
        "5e-17": Decimal("1e-16"),
    }
    assert (
        evaluate(spark, lambda text: casts.to_decimal(text, 20, 16), expected)
        == expected
    )


def test_to_timestamp_supports_formats_with_timezone_offset(spark):
    formats = ("dd.MM.yyyy HH:mm XXX", "'Z'yyyyMMdd")
    expected = {
        "05.01.2024 10:00 +02:00": datetime(2024, 1, 5, 8),
        "Z20240105": datetime(2024, 1, 5),
        "x": None,
    }
    assert (
        evaluate(spark, lambda text: casts.to_timestamp(text, formats), expected)
        == expected
    )


def test_freeform_timestamp_parses_common_formats_and_returns_null_for_invalid_dates(
    spark,
):
    expected = {
        text: datetime.fromisoformat(iso_text)
        for text, iso_text in COMMON_DATE_CASES.items()
    }
    expected |= dict.fromkeys(INVALID_DATES)
    assert evaluate(spark, dates.freeform_timestamp, expected) == expected


def test_freeform_timestamp_round_trips_formatted_timestamps(spark):
    rng = random.Random(0)
    date_formats = (
        "%A, %B %d, %Y",
        "%d %b %Y",
        "%m/%d/%y",
        "%Y/%m/%d",
        "%d-%B-%Y",
        "%a %b %d %Y",
        "%Y %b %d",
        "%Y%m%d",
    )
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=rng.randrange(3 * 10**9))
        for _ in range(2000)
    ]
    expected = {
        timestamp.strftime(
            rng.choice(date_formats) + rng.choice([" %H:%M:%S", ", %I:%M:%S %p"])
        ): timestamp
        for timestamp in timestamps
    }
    assert evaluate(spark, dates.freeform_timestamp, expected) == expected


def test_freeform_timestamp_does_not_raise_on_random_strings(spark):
    texts = generate_random_strings(
        [
            "Jan ",
            "5 ",
            "2024 ",
            "99",
            "/",
            "-",
            ":",
            "10:15",
            ":99",
            "pm",
            "+",
            "T",
            "sun",
            ".",
        ]
    )
    assert len(evaluate(spark, dates.freeform_timestamp, texts)) == len(texts)


def test_sequenced_ids_are_uuids_in_sequence_order(spark):
    numbers = [-(2**63), -17, -1, 0, 1, 15, 16, 255, 2**40, 2**63 - 1]
    ids = evaluate(spark, sequenced_id, map(str, numbers))
    assert [ids[str(number)] for number in numbers] == sorted(ids.values())
    assert {uuid.UUID(generated_id).version for generated_id in ids.values()} == {8}
