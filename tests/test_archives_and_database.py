import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from hemline.runtime import create_local_dataframe
from hemline.sources.archives import Archive
from hemline.sources.database import (
    Database,
    get_configured_database,
    create_embedded_database,
)
from tests.compare import assert_same_rows
from tests.samples import make_detail_df, write_file

DAY = date(2024, 7, 15)
NEXT_DAY = date(2024, 7, 16)


def test_archive_round_trips_arbitrary_strings_and_numbers(spark, tmp_path):
    # Randomly generated edge-case strings.
    rng = random.Random(5)
    tokens = [*' ",\\#\t\n\r\x00\x1f\ufeff\u2028é🧵', "\r\n", "NA", "null"]
    rows = [
        {
            "first": "".join(rng.choices(tokens, k=rng.randrange(4))),
            "number": rng.uniform(-1, 1) * 10.0 ** rng.randrange(-30, 30),
            "last": "".join(rng.choices(tokens, k=rng.randrange(4))),
        }
        for _ in range(5000)
    ]
    rows.append({"first": "x" * 2_000_000, "number": 1.0, "last": "last"})
    archive = Archive(spark, str(tmp_path))
    archive.write(
        create_local_dataframe(spark, rows, "first string, number double, last string"),
        "sales",
        DAY,
    )
    restored = {
        row.number: (row.first, row.last)
        for row in archive.read("sales", DAY).collect()
    }
    assert [
        row
        for row in rows
        if restored.get(row["number"]) != (row["first"] or None, row["last"] or None)
    ] == []
    assert len(restored) == len(rows)


def test_rerun_overwrites_only_its_own_date(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for count, day in ((1, DAY), (2, NEXT_DAY), (3, DAY)):
        assert archive.write(spark.range(count), "sales", day)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "sales-20240715",
        "sales-20240716",
    ]
    assert [archive.read("sales", day).count() for day in (DAY, NEXT_DAY)] == [3, 2]
    assert archive.newest_date("sales") == NEXT_DAY


def test_failed_rerun_preserves_existing_archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(spark.range(3), "sales", DAY)
    with pytest.raises(Exception, match="lost feed"):
        archive.write(
            spark.range(1).select(F.raise_error("lost feed").cast("long").alias("id")),
            "sales",
            DAY,
        )
    assert archive.read("sales", archive.newest_date("sales")).count() == 3


def test_archive_supports_self_overwrite_and_retains_previous_versions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(spark.range(3), "sales", DAY)
    for min_id in (1, 2):
        archive.write(
            archive.read("sales", DAY).filter(F.col("id") >= min_id), "sales", DAY
        )
    assert archive.read("sales", DAY).collect() == [(2,)]
    assert len(list(tmp_path.glob("sales-20240715/_retired/*/_schema.json"))) == 2


def test_archive_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    write_file(tmp_path / "sales-20240715" / "notes.txt", "keep me")
    with pytest.raises(FileExistsError):
        Archive(spark, str(tmp_path)).write(spark.range(1), "sales", DAY)


def test_newest_date_ignores_incomplete_and_unrelated_archives(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    write_file(tmp_path / "sales-20240716" / "part-0.csv", "id", "1")
    with pytest.raises(FileNotFoundError):
        archive.newest_date("sales")
    with pytest.raises(FileNotFoundError):
        archive.read("sales", NEXT_DAY)
    archive.write(spark.range(1), "sales", DAY)
    archive.write(spark.range(1), "sales-abroad", NEXT_DAY)
    assert archive.newest_date("sales") == DAY


def test_archiving_can_be_disabled(spark):
    assert Archive(spark, None).write(spark.range(1), "sales", DAY) is False


def test_replace_table_is_idempotent_and_filters_are_pushed_down(spark, tmp_path):
    database = create_embedded_database(spark, str(tmp_path / "database"))
    df = make_detail_df(
        spark,
        {"sku": " 🧵" * 40_000},
        {"sku": None, "date": None, "b2b": None, "amount": None},
    )
    for _ in range(2):
        database.replace_table("lines", df)
    stored_df = database.read_table(spark, "lines")
    assert_same_rows(stored_df.collect(), df.collect())
    assert (
        "*GreaterThan(amount"
        in stored_df.filter("amount > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_failed_replace_preserves_live_table(spark, tmp_path):
    database = create_embedded_database(spark, str(tmp_path / "database"))
    database.replace_table("lines", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        database.replace_table(
            "lines",
            spark.range(8).selectExpr("IF(id = 7, raise_error('disk full'), id) AS id"),
        )
    assert database.read_table(spark, "lines", split_by="id").count() == 3


def test_external_table_is_read_in_balanced_partitions_despite_outlier_dates(
    spark, tmp_path
):
    database = create_embedded_database(spark, str(tmp_path / "database"))
    date_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN DATE '1969-01-01' ELSE DATE '2024-01-01' + int(id % 80) END"
    df = spark.range(800).selectExpr("id AS NUMBER", f"{date_expr} AS DATE")
    df.write.jdbc(database.url, "foreign_lines")
    for column in ("date", "number"):
        stored_df = database.read_table(spark, "foreign_lines", split_by=column)
        assert_same_rows(stored_df.collect(), df.collect())
        partition_sizes = [
            size
            for _, size in stored_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            len(partition_sizes) == database.connections and max(partition_sizes) < 120
        )


def test_credentials_are_read_from_session_config_and_hidden_from_repr(
    spark, configure
):
    assert get_configured_database(spark) is None
    # The URL and password are dummy test values.
    configure(
        {
            "spark.hemline.jdbc.url": "jdbc:example://host/db?password=abc",
            "spark.hemline.jdbc.password": "abc",
        }
    )
    database = get_configured_database(spark)
    assert database == Database(
        "jdbc:example://host/db?password=abc", {"password": "abc"}
    )
    assert "abc" not in repr(database)
