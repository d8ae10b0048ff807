from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hemline.runtime import create_local_dataframe
from hemline.sources.files import HadoopFileSystem
from hemline.sources.tables import (
    BucketedTable,
    LoadId,
    MissingTableError,
    MonthlyTable,
    Table,
)
from tests.compare import assert_same_rows

SCHEMA = "date date, name string, units int"
APRIL, MAY, JUNE, JULY = (date(2024, month, 9) for month in (4, 5, 6, 7))
EXISTING_ROWS = [(APRIL, "a", 1), (MAY, "b", 2), (MAY, None, 3), (None, "c", 4)]


def rows(spark, *values):
    return create_local_dataframe(
        spark, [dict(zip(("date", "name", "units"), row)) for row in values], SCHEMA
    )


def list_data_files(table, month):
    return sorted(Path(table.path, f"year_month={month}").glob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    assert table.replace(rows(spark, *EXISTING_ROWS)) == 4
    return table


def test_create_initializes_empty_table_and_preserves_existing_table(
    spark, tmp_path, table
):
    new_table = MonthlyTable(spark, str(tmp_path / "fresh"))
    with pytest.raises(MissingTableError):
        new_table.read()
    new_table.create(SCHEMA)
    table.create(SCHEMA)
    assert (new_table.read().dtypes, new_table.read().count()) == (
        table.read().dtypes,
        0,
    )
    assert_same_rows(table.read().collect(), EXISTING_ROWS)


def test_table_is_readable_as_plain_parquet(spark, table):
    table.append(rows(spark, (JUNE, "d", 5)))
    assert spark.read.parquet(table.path).count() == 5


def test_replace_removes_old_partitions_in_dynamic_overwrite_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(rows(spark, (JUNE, "d", 5)))
    assert_same_rows(table.read().collect(), [(JUNE, "d", 5)])


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.xlsx").touch()
    with pytest.raises(FileExistsError, match="budget.xlsx"):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "budget.xlsx").exists()


def test_read_raises_missing_table_error_after_failed_initial_write(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).selectExpr(
                "IF(id = 7, raise_error('disk full'), 1) AS units"
            )
        )
    table.create(SCHEMA)
    with pytest.raises(MissingTableError):
        table.read()


def test_failed_replace_preserves_existing_rows_and_cleans_up_staged_files(
    spark, table
):
    failing_expr = F.expr("IF(units = 6, raise_error('disk full'), name)")
    failing_df = (
        rows(spark, (JUNE, "d", 5), (JULY, "e", 6))
        .repartition(2)
        .withColumn("name", failing_expr)
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert_same_rows(table.read().collect(), EXISTING_ROWS)
    assert not list(Path(table.path, "_staged").iterdir())


def test_replace_can_read_from_target_table_and_retires_old_files(table):
    old_files = {path.name for path in Path(table.path).glob("*/*.parquet")}
    assert table.replace(table.read().filter("units > 2")) == 2
    assert_same_rows(table.read().collect(), EXISTING_ROWS[2:])
    assert {
        path.name for path in Path(table.path, "_retired").rglob("*.parquet")
    } == old_files


def test_upsert_performs_single_parquet_write(spark, table, monkeypatch):
    original, paths = DataFrameWriter.parquet, []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (paths.append(path), original(writer, path)),
    )
    table.upsert(rows(spark, (MAY, "b", 20), (JUNE, "d", 5)), ["date", "name"])
    assert len(paths) == 1


def test_replace_writes_one_file_per_small_partition_regardless_of_task_count(
    spark, table, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    table.replace(
        spark.range(9000)
        .selectExpr("DATE '2024-01-01' + int(id % 360) AS date", "id")
        .repartition("id")
    )
    assert len(list(Path(table.path).glob("year_month=*/*.parquet"))) == 12


def test_read_date_range_is_inclusive_and_excludes_null_dates(table):
    assert_same_rows(table.read(since=APRIL, until=APRIL).collect(), EXISTING_ROWS[:1])
    assert_same_rows(table.read(since=date(2024, 4, 10)).collect(), EXISTING_ROWS[1:3])
    assert_same_rows(table.read(until=MAY).collect(), EXISTING_ROWS[:3])


def test_upsert_rewrites_only_file_containing_matched_key(spark, table):
    original_files = list_data_files(table, 202404) + list_data_files(table, 202405)
    table.append(rows(spark, (MAY, "late", 1), (MAY, "later", 1)))
    table.upsert(rows(spark, (MAY, "late", 10)), ["date", "name"])
    assert (
        all(path.exists() for path in original_files)
        and len(list_data_files(table, 202405)) == 2
    )
    assert_same_rows(
        table.read().collect(), [*EXISTING_ROWS, (MAY, "late", 10), (MAY, "later", 1)]
    )


def test_bucketed_table_distributes_keys_and_rejects_bucket_count_change(
    spark, tmp_path
):
    table = BucketedTable(spark, str(tmp_path / "table"), ["id"], buckets=4)
    table.replace(spark.range(100).withColumn("units", F.lit(1)))
    assert table.stored_partitions() == {0, 1, 2, 3}
    assert len(table.upsert(spark.range(1).withColumn("units", F.lit(5)), ["id"])) == 1
    assert table.read().agg(F.count("*"), F.sum("units")).first() == (100, 104)
    with pytest.raises(ValueError, match="partitioned by"):
        BucketedTable(spark, table.path, ["id"], buckets=8).read()


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    april_files = list_data_files(table, 202404)
    table.replace_partitions(rows(spark, (MAY, "new", 9)), [202405, 0])
    assert_same_rows(table.read().collect(), [(APRIL, "a", 1), (MAY, "new", 9)])
    assert list_data_files(table, 202404) == april_files


def test_upsert_matches_null_keys_and_inserts_new_keys(spark, table):
    table.upsert(rows(spark, (MAY, None, 30), (JUNE, "d", 5)), ["date", "name"])
    assert_same_rows(
        table.read().collect(),
        [*EXISTING_ROWS[:2], (MAY, None, 30), EXISTING_ROWS[3], (JUNE, "d", 5)],
    )


@pytest.mark.parametrize("settings", [{}, {"fs.AbstractFileSystem.file.impl": ""}])
def test_append_is_idempotent_per_load_id_with_and_without_rename_support(
    spark, table, configure, settings
):
    configure(settings)
    table = MonthlyTable(spark, table.path)
    for load_id in (
        LoadId("feed", 0),
        LoadId("feed", 1),
        LoadId("feed", 1),
        LoadId("feed", 0),
        LoadId("other"),
    ):
        table.append(rows(spark, (MAY, "late", 1)), load_id)
    assert table.read().filter("name = 'late'").count() == 3


@pytest.mark.parametrize(
    ("step", "successes"),
    [("write_json", 0), ("move", 1), ("move", 3), ("write_json", 1)],
)
def test_retry_applies_change_exactly_once_after_failure_at_any_step(
    spark, table, monkeypatch, step, successes
):
    def apply_change():
        new_rows_df = rows(spark, (APRIL, "x", 7), (JUNE, "y", 8), (JULY, "z", 9))
        table.recover()
        doubled_df = table.read([202405]).withColumn("units", F.col("units") * 2)
        table.replace_partitions(
            doubled_df.union(new_rows_df), [202405], LoadId("doubling")
        )

    original = getattr(HadoopFileSystem, step)
    calls = []

    def inject_failure(self, *args):
        calls.append(args)
        if len(calls) > successes:
            raise OSError("power cut")
        original(self, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(HadoopFileSystem, step, inject_failure)
        apply_change()
    if successes:
        with pytest.raises(MissingTableError, match="hasn't finished"):
            table.read()
    apply_change()
    expected = [
        (APRIL, "a", 1),
        (MAY, "b", 4),
        (MAY, None, 6),
        (None, "c", 4),
        (APRIL, "x", 7),
        (JUNE, "y", 8),
    ]
    assert_same_rows(table.read().collect(), [*expected, (JULY, "z", 9)])
