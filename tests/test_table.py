import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from keyfold import WriteConflictError
from keyfold.columns import RAW_SCHEMA
from keyfold.runtime import (
    concurrently,
    discarding_intermediates,
    materialize,
    scratch_path,
)
from keyfold.sources.files import Layout
from keyfold.sources.table import Table
from tests.helpers import sorted_values, make_raw_df, make_record


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [name] {é} 100%")).create(RAW_SCHEMA)


def rows(spark, *raw_ids):
    return make_raw_df(spark, [make_record(raw_id, 1, 1) for raw_id in raw_ids])


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_create_preserves_existing_rows(spark, table):
    table.append(rows(spark, "a"))
    assert sorted_values(Table(spark, table.path).create(RAW_SCHEMA)) == ["a"]


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_reads_use_snapshot_isolation(spark, table):
    table.append(rows(spark, "a"))
    base_snapshot = table.snapshot()
    draft = table.draft(base_snapshot.rows.withColumn("_raw_id", lit("b")))
    assert sorted_values(table) == ["a"]
    table.publish(draft, base_snapshot)
    assert (sorted_values(base_snapshot.rows), sorted_values(table)) == (["a"], ["b"])
    assert sorted_values(table.snapshot(base_snapshot.version).rows) == ["a"]


def test_overlapping_rewrites_raise_write_conflict(spark, table):
    table.append(rows(spark, "a"))
    base_snapshot = table.snapshot()
    Table(spark, table.path).overwrite(rows(spark, "first"))
    with pytest.raises(WriteConflictError):
        table.publish(table.draft(rows(spark, "second")), base_snapshot)
    assert sorted_values(table) == ["first"]


def test_concurrent_appends_are_all_committed(spark, table):
    drafts = [table.draft(rows(spark, raw_id)) for raw_id in "abcdef"]
    concurrently(
        spark,
        *(
            lambda draft=draft: Table(spark, table.path).publish(draft)
            for draft in drafts
        ),
    )
    assert sorted_values(table) == list("abcdef")


def test_idempotent_appends_do_not_create_duplicates(spark, table):
    for _ in range(2):
        table.append(rows(spark, "a"), once_for="batch 1")
        table.append_new(rows(spark, "a", "b", "b"))
    assert sorted_values(table) == ["a", "b"]


def test_append_matches_columns_by_name_and_validates_types(spark, table):
    table.append(rows(spark, "a").select(RAW_SCHEMA.names[::-1]))
    assert sorted_values(table) == ["a"]
    with pytest.raises(ValueError, match="_raw_id"):
        table.append(rows(spark, "a").withColumn("_raw_id", lit(1)))


def test_adopted_files_are_never_modified_or_reported_obsolete(spark, table, tmp_path):
    rows(spark, "a", "b").write.parquet(str(tmp_path / "source"))
    source_files = set((tmp_path / "source").iterdir())
    table.adopt(str(tmp_path / "source"))
    append_result = table.append(rows(spark, "c"))
    assert sorted_values(
        table.snapshot().holding(lambda df: df.filter("_raw_id = 'c'")).rows
    ) == ["c"]
    table.truncate()
    assert (
        sorted_values(table) == []
        and set((tmp_path / "source").iterdir()) == source_files
    )
    assert table.obsolete_files(keep_versions=2) == []
    assert table.obsolete_files(keep_versions=1) == sorted(
        file.path for file in append_result.files
    )


def test_copied_table_reads_files_from_new_location(spark, table, tmp_path):
    table.append(rows(spark, "a"))
    copied_table = Table(
        spark, shutil.copytree(to_local_path(table.path), tmp_path / "copy")
    )
    assert sorted_values(copied_table) == ["a"] and all(
        "/copy/" in file.path for file in copied_table.snapshot().files
    )


def test_day_layout_sorts_within_files_and_splits_skewed_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path)).create(RAW_SCHEMA, Layout.by_day("_data"))
    skewed_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "sha2(CAST(id AS STRING), 256) AS _raw_id",
        "IF(id % 10 = 0, CAST(hash(id) AS STRING), 'hot') AS _data",
        "make_timestamp_ntz(2024, 1, IF(id % 100 = 0, 2, 1), 0, 0, 0) AS _extracted_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS _loaded_at",
    )
    table.overwrite(skewed_df)
    for file in table.snapshot().files:
        file_values = (
            pq.ParquetFile(to_local_path(file.path))
            .read(["_data"])["_data"]
            .to_pylist()
        )
        assert file_values == sorted(file_values) and len(file_values) < 400_000 / 3
    assert (
        table.read_partitioned().filter("extracted_day = '2024-01-02'").count() == 4000
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cleanup_removes_only_intermediates_created_in_context(spark):
    retained_df = materialize(rows(spark, "kept"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with discarding_intermediates(spark):
        assert (
            sorted_values(materialize(retained_df)) == ["kept"]
            and set(checkpoint_dir.iterdir()) > initial_paths
        )
    assert (
        sorted_values(retained_df) == ["kept"]
        and set(checkpoint_dir.iterdir()) == initial_paths
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch_path(spark, "rows").startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "rows")
