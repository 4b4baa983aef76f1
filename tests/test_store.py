import pytest
from pyspark.sql import functions as F

from basketrec.schemas import LONG, TEXT, SchemaError, build_schema
from basketrec.sources.store import KeyedTable, Table
from tests.support import inject_failure, frame, collect_sorted_rows

RATING_SCHEMA = "customer_id bigint, product_id bigint, rating double, rating_kind string, split string"


def test_replace_overwrites_and_append_adds_rows(spark, folder):
    table = Table(spark, folder)
    table.replace(spark.range(3))
    table.replace(spark.range(10, 12))
    table.append(spark.range(20, 21))
    assert collect_sorted_rows(Table(spark, folder).read()) == [(10,), (11,), (20,)]
    assert ["00000001-replace" in path for path in table.unused_paths()] == [True, True]


def test_failed_write_preserves_existing_rows(spark, folder):
    table = Table(spark, folder)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(inject_failure(spark.range(100), F.col("id") == 99))
    assert collect_sorted_rows(Table(spark, folder).read()) == [(0,), (1,)]
    table.replace(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(5,)]


def test_labelled_append_is_idempotent(spark, folder):
    for _ in range(2):
        Table(spark, folder).append(spark.range(2), label="monday")
    assert Table(spark, folder).read().count() == 2


def test_ensure_rebuilds_only_when_label_changes(spark, folder):
    table = Table(spark, folder)
    table.ensure("a", lambda: spark.range(1))
    assert table.ensure("a", lambda: pytest.fail("built twice")).count() == 1
    assert table.ensure("b", lambda: spark.range(2)).count() == 2
    assert table.ensure("a", lambda: spark.range(3)).count() == 3


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_unwritten_table_reads_as_empty_only_with_schema(spark, folder):
    assert Table(spark, folder, build_schema(id=LONG)).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_replace_rejects_schema_mismatch(spark, folder):
    with pytest.raises(SchemaError, match="column id is bigint, not string"):
        Table(spark, folder, build_schema(id=TEXT)).replace(spark.range(1))


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, folder, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, folder, build_schema(id=LONG, note=TEXT), ["id"])
    batches = [[(1, "a"), (2, "a")], [(2, None)], [(3, "c")], [(1, "d")]]
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(
            frame(spark, batches[batch_id], "id bigint, note string"),
            f"batch {batch_id}",
        )
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, None), (3, "c")]


def test_buckets_are_read_and_compacted_independently(spark, folder, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    table = KeyedTable(
        spark, folder, build_schema(id=LONG, note=TEXT), ["id"], buckets=4
    )
    table.upsert(spark.range(40).selectExpr("id", "'old' AS note"), "all")
    initial_files = set(table.read().inputFiles())
    key_df = spark.range(7, 8)
    for note in ("newer", "newest"):
        table.upsert(key_df.withColumn("note", F.lit(note)), note)

    assert collect_sorted_rows(table.read()) == [
        (key, "newest" if key == 7 else "old") for key in range(40)
    ]
    assert (
        collect_sorted_rows(table.read_around(key_df)) == [(7, "newest")]
        and len(table.read_around(key_df).inputFiles()) == 1
    )
    assert (
        len(initial_files) == 4
        and len(initial_files & set(table.read().inputFiles())) == 3
    )
    assert len(table.unused_paths()) == 2
    with pytest.raises(ValueError, match="has 4 buckets"):
        KeyedTable(spark, folder, table.schema, ["id"], buckets=8).read()


def test_keyed_table_rejects_unbucketed_data(spark, folder):
    Table(spark, folder).append(spark.range(3))
    with pytest.raises(ValueError, match="without buckets"):
        KeyedTable(spark, folder, build_schema(id=LONG), ["id"]).read()
