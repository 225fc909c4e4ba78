"""Compare strict and relaxed JSON parsing with Python's parser. Malformed inputs are synthetic."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, length, size

from keyfold.functions import outsized, payloads
from keyfold.operators.discovery import profile_nested_paths
from keyfold.runtime import create_local_df
from keyfold.sources.relaxed import ingest_relaxed_json
from tests.helpers import evaluate
from tests.model import values
from tests.model.data import assert_rows_equal, collect_rows
from tests.odd_tables import RELAXED_JSON_PAYLOADS, LITERALS_BY_TYPE

JSON_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,45})(\.[0-9]{0,45}[1-9]0{0,3})?([eE][+-]?[0-9]{1,3})?",
    fullmatch=True,
)
JSON_STRINGS = st.text("ab1e.5 \"'\\/{}[]:,\n\té😀Ａ", max_size=8).map(json.dumps)
JSON_DOCUMENTS = st.recursive(
    JSON_NUMBERS.filter(lambda token: not token.lower().startswith("-0e"))
    | JSON_STRINGS
    | st.sampled_from(["true", "null"]),
    lambda inner: st.lists(inner, max_size=4).map(
        lambda items: f"[{' , '.join(items)}]"
    )
    | st.lists(st.tuples(JSON_STRINGS, inner).map(" : ".join), max_size=4).map(
        lambda pairs: f"{{{','.join(pairs)}\n}}"
    ),
    max_leaves=8,
)


def compact_or_none(text):
    try:
        return values.compact(values.parse_json(text))
    except ValueError:
        return None


def mutate_strings(texts, count):
    """Yield copies of the strings with one character inserted, replaced or removed."""
    rng = random.Random(0)
    for text in rng.choices([text for text in texts if text], k=count):
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *"{}[],:\"'\\ 1e.-xé"]) + text[
            pos + rng.randrange(2) :
        ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_DOCUMENTS, min_size=30, max_size=40))
def test_compact_json_is_lossless(spark, texts):
    assert evaluate(spark, payloads.compact_json, texts) == {
        text: compact_or_none(text) for text in texts
    }


def test_malformed_json_rejection_matches_python_parser(spark):
    texts = set(mutate_strings(LITERALS_BY_TYPE["json"], 5000))
    assert evaluate(spark, payloads.is_readable, texts) == {
        text: values.readable(text) is not None for text in texts
    }
    accepted = evaluate(
        spark, lambda text: payloads.compact_json(text).isNotNull(), texts
    )
    assert accepted == {text: compact_or_none(text) is not None for text in texts}


def test_relaxed_json_matches_reference_parser_and_round_trips_as_strict(spark):
    bodies_df = create_local_df(
        spark,
        [(text,) for text in set(mutate_strings(RELAXED_JSON_PAYLOADS, 5000))],
        "body string",
    ).repartition(4)
    converted_df = ingest_relaxed_json(bodies_df, "body")
    for body, payload, status in collect_rows(converted_df):
        members = values.parse_relaxed_json(body)
        assert payload == (None if members is None else values.compact(members)), body
        assert (status == "strict") == (values.readable(body) is not None), body
    reingested_df = ingest_relaxed_json(
        converted_df.filter("payload IS NOT NULL").selectExpr("payload AS body"), "body"
    )
    assert all(row == (row[0], row[0], "strict") for row in collect_rows(reingested_df))


def test_large_payloads_are_not_truncated(spark):
    members = {"text": 'a\\"1e5 ' * 200_000, "list": [1.5] * 100_000}
    text = json.dumps(members)[:-1] + ', "wide": 1.00000000000000000001e5}'
    assert evaluate(spark, payloads.compact_json, [text])[text] == compact_or_none(text)
    relaxed = evaluate(spark, payloads.compact_relaxed_json, [text])
    assert relaxed[text] == compact_or_none(text)


OVERSIZED_PAYLOADS = {
    "deep": '{"a":' + "[" * 1500 + "]" * 1500 + "}",
    "very deep": '{"a":' * 100_000 + "1" + "}" * 100_000,
    "long name": f'{{"{"n" * 60_000}":1}}',
    "long number": f'{{"a":{"9" * 2000}}}',
    "long string": f'{{"a":"{"x" * 20_000_001}"}}',
}


@pytest.mark.parametrize("case", OVERSIZED_PAYLOADS)
def test_valid_json_parses_at_any_depth_or_length(spark, case):
    text = col("text")
    df = create_local_df(
        spark,
        [(f" {OVERSIZED_PAYLOADS[case]}",), (OVERSIZED_PAYLOADS[case][:-1],)],
        "text string",
    ).repartition(2)
    columns = [
        length(payloads.compact_json(text)),
        payloads.is_readable(text),
        size(payloads.members(text)) == 1,
    ]
    assert_rows_equal(
        df.select(columns),
        [(len(OVERSIZED_PAYLOADS[case]), True, True), (None, False, None)],
    )


def test_fallback_parser_matches_primary_on_valid_and_malformed_json(spark):
    texts = {
        *LITERALS_BY_TYPE["json"],
        *mutate_strings(LITERALS_BY_TYPE["json"], 3000),
        '"\\u001f\\\\u001f"',
        "-0.0",
        "[1.50E+3]",
        "",
    }
    assert evaluate(spark, outsized.compact_json, texts) == evaluate(
        spark, payloads.compact_json, texts
    )
    bodies = set(mutate_strings(RELAXED_JSON_PAYLOADS, 3000))
    relaxed = evaluate(
        spark,
        lambda body: payloads.object_or_null(outsized.compact_json(body, relaxed=True)),
        bodies,
    )
    assert relaxed == evaluate(
        spark,
        lambda body: payloads.object_or_null(payloads.compact_relaxed_json(body)),
        bodies,
    )


def test_typical_payloads_skip_python_fallback(spark):
    texts = [
        '{"a":{"😀":1}}',
        "{",
        f'{{"a":"{"x" * 5000}"}}',
        OVERSIZED_PAYLOADS["deep"],
        '{"a":{"😀":1,"Ａ":2}}',
    ]
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    for projection in payloads.build_field_projections(
        col("text"), ["a"], as_json={"a"}, exact={"a"}
    ):
        df = df.withColumns(projection)
    assert [payload for (payload,) in collect_rows(df.select("_in_doubt"))] == [
        None,
        None,
        None,
        *texts[3:],
    ]
    assert collect_rows(df.select("_texts"))[-1] == (['{"Ａ":2,"😀":1}'],)


def test_keys_sort_by_utf8_bytes_and_parser_sentinel_cannot_be_injected(spark):
    sentinel = "kf~7d3b9c51a0f6~"
    texts = [
        '{"😀":1,"Ａ":2,"a":3}',
        r'[{"\ud83d\ude00":1,"\uff21":2}]',
        f'{{"a":1}},"{sentinel}"] junk',
        f'"{sentinel}12"',
    ]
    assert evaluate(spark, payloads.compact_json, texts) == {
        text: compact_or_none(text) for text in texts
    }


def test_paths_are_profiled_to_any_depth(spark):
    depths = {"a": 1500, "b": 20, "c": 3}
    rows = [
        (name, '{"a":' + "[" * depth + "1,1" + "]" * depth + "}")
        for name, depth in depths.items()
    ]
    expected = [
        ('$["a"]' + "[*]" * depth, "number", depth + 1, 2, 1)
        for depth in depths.values()
    ]
    for level in range(1500):
        record_count = sum(level < depth for depth in depths.values())
        expected.append(
            ('$["a"]' + "[*]" * level, "array", level + 1, record_count, record_count)
        )
    invalid_rows = [("array", "[" * 1500 + "]" * 1500), ("cut", rows[0][1][:-1])]
    assert_rows_equal(
        profile_nested_paths(
            create_local_df(spark, rows + invalid_rows, "_raw_id string, _data string")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "name", ["_deleted_at", "a/b", 'it\'s "gone" \\', "supprimé😀"]
)
def test_member_prefilter_matches_all_escape_variants(spark, name):
    plain = json.dumps(name, ensure_ascii=False)
    code_units = name.encode("utf-16-be").hex(" ", 2).upper().split()
    encoded_keys = [
        plain,
        json.dumps(name),
        plain.replace("/", "\\/"),
        '"' + "".join(f"\\u{u}" for u in code_units) + '"',
    ]
    expected = {
        f"{{{key} :\n{value}}}": True
        for key in encoded_keys
        for value in ("false", '"no"')
    }
    expected |= {f"{{{plain}: null}}": False, '{"other": "\\u4e00"}': False}
    assert (
        evaluate(
            spark, lambda _: expr(payloads.may_have_member_sql("text", name)), expected
        )
        == expected
    )
