"""Tests for exporting and loading dump files. The truncated and malformed lines are synthetic."""

import gzip
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import array, get

from keyfold import load_dump, seed_from_dump
from keyfold.queries.inputs import USERS
from keyfold.sources.dumps import Dialect, export_raw, read_export
from tests.helpers import sorted_values, crash, day, evaluate, make_raw_df, make_record
from tests.model import values
from tests.model.data import assert_rows_equal


@pytest.fixture
def tables(warehouse):
    return warehouse.stream(USERS)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "dumps").mkdir()
    return tmp_path / "dumps"


def make_dump_line(raw_id, key, suffix=""):
    return f'{raw_id}\t{{"id": {key}}}\t2024-01-01 00:00:00{suffix}'


def test_export_round_trips_losslessly(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices(" \t|\"'\\\n\r,#aé😀\x00", k=rng.randint(0, 6)))
        for _ in range(3000)
    }
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1582, 10, 10),
    ]
    rows = [
        (text, text, rng.choice(timestamps), rng.choice([None, *timestamps]))
        for text in texts | {"x" * 2_000_000}
    ]
    rows.append(("_raw_id", "_data", day(1), None))
    export_raw(make_raw_df(spark, rows), str(tmp_path / "out"))
    assert_rows_equal(read_export(spark, str(tmp_path / "out")), rows)


def test_exported_files_have_header_and_pipe_quoting(spark, tmp_path):
    rows = [
        ("a", ' {"x":"\\"} ', day(1), None),
        ("b", "1|2\t3", day(1), day(2)),
        ("c", "", day(1), None),
    ]
    export_raw(make_raw_df(spark, rows).coalesce(1), str(tmp_path / "out"))
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text().split("\n") == [
        "_raw_id\t_data\t_extracted_at\t_loaded_at",
        'a\t {"x":"\\"} \t2024-01-01 00:00:00.000000\t',
        "b\t|1||2\t3|\t2024-01-01 00:00:00.000000\t2024-01-02 00:00:00.000000",
        "c\t||\t2024-01-01 00:00:00.000000\t",
        "",
    ]


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(";", "^")])
def test_load_dump_restores_raw_table_from_export(spark, tables, tmp_path, dialect):
    rows = [
        make_record("a", 1, 1, first_name="x|y;z^", loaded=3),
        make_record("b", 2, 1),
    ]
    export_raw(make_raw_df(spark, rows), str(tmp_path / "out"), dialect)
    load_dump(tables, [str(tmp_path / "out")], keep_stamps=True, dialect=dialect)
    assert_rows_equal(tables.raw.read(), rows)


def test_field_splitting_matches_reference_parser(spark):
    rng, dialect = random.Random(0), Dialect()
    lines = {
        "".join(rng.choices('||\t\ta "\\', k=rng.randint(0, 9))) for _ in range(5000)
    }

    def parse_fields(line):
        return array(*(dialect.unquote(get(dialect.split(line), i)) for i in range(4)))

    assert evaluate(spark, parse_fields, lines) == {
        line: values.split_dump_line(line) for line in lines
    }


def test_load_dump_skips_only_first_line_of_each_file(tables, folder):
    (folder / "blank.tsv").write_text(f"\n{make_dump_line('after blank', 1)}\n")
    (folder / "headless.tsv").write_text(
        f"{make_dump_line('twice', 2)}\n{make_dump_line('twice', 2)}"
    )
    (folder / "windows.tsv").write_bytes(
        f"\ufeffheader\r\n{make_dump_line('crlf', 3)}\r\n\r\n".encode()
    )
    (folder / "packed.tsv.gz").write_bytes(
        gzip.compress(f"header\n{make_dump_line('packed', 4)}\n".encode())
    )
    (folder / "empty.tsv").write_text("")
    load_dump(tables, [str(folder)])
    assert sorted_values(tables.raw) == ["after blank", "crlf", "packed", "twice"]
    assert sorted_values(tables.rejected_lines, "reason") == []


def test_multi_split_read_skips_only_header_and_does_not_cache(
    tables, folder, configure, monkeypatch
):
    monkeypatch.setattr(type(tables.spark.range(0)), "persist", crash)
    (folder / "large.tsv").write_text(
        "\n".join(make_dump_line(f"{i:05}", i) for i in range(3000))
    )
    configure("spark.sql.files.maxPartitionBytes", "10k")
    load_dump(tables, [str(folder)])
    assert sorted_values(tables.raw) == [f"{i:05}" for i in range(1, 3000)]


def test_malformed_lines_are_rejected_without_affecting_valid_lines(tables, folder):
    malformed_lines = {
        'cut\t|{"id":': "bad_payload",
        "\t\t\t": "no_raw_id",
        make_dump_line("late", 5, " or so"): "bad_time",
    }
    valid_lines = [
        make_dump_line("short", 1),
        make_dump_line("long", 2, "\t\\N\tmore\tcells"),
    ]
    (folder / "mixed.tsv").write_text(
        "\n".join(["header", valid_lines[0], *malformed_lines, "", valid_lines[1]])
    )
    for _ in range(2):
        load_dump(
            tables, [str(folder)], compact_payloads=True, once_for="the same load"
        )
    assert_rows_equal(
        tables.raw.read(),
        [("short", '{"id":1}', day(1), None), ("long", '{"id":2}', day(1), None)],
    )
    assert_rows_equal(
        tables.rejected_lines.read().select("line_text", "reason"),
        malformed_lines.items(),
    )
    assert (folder / "mixed.tsv").exists()


def test_seed_replaces_existing_rows_and_assigns_same_new_ids_in_both_tables(
    spark, tables, folder
):
    tables.create().raw.append(
        make_raw_df(spark, [make_record("old", 1, 9, deleted=True)])
    )
    (folder / "seed.tsv").write_text(
        "\n".join(
            [
                "header",
                make_dump_line("a", 1),
                make_dump_line("a", 1),
                make_dump_line("a", 2),
            ]
        )
    )
    assert seed_from_dump(tables, [str(folder)]) == 0
    assert sorted_values(tables.final, "id") == [1, 2]
    assert sorted_values(tables.raw) == sorted_values(
        tables.final
    ) and "a" not in sorted_values(tables.raw)

    (folder / "keyless.tsv").write_text(
        "\n".join(["header", make_dump_line("b", "null"), make_dump_line("b", "null")])
    )
    assert seed_from_dump(tables, [str(folder)]) == 2
    assert sorted_values(tables.final) == []
