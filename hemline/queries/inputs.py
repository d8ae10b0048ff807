"""Shared input datasets and setup helpers for the queries."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hemline.ml.features import filter_complete_rows
from hemline.operators import sales
from hemline.operators.cleaning import clean_international, clean_marketplace
from hemline.runtime import run_concurrently, create_scratch_folder, new_work_folder
from hemline.sources.csv_feeds import (
    INTERNATIONAL_LAYOUT,
    MARKETPLACE_LAYOUT,
    write_export,
)
from hemline.sources.landing import read_landing
from hemline.sources.warehouse import Warehouse

# Use a fixed run timestamp so that query results don't depend on the system clock.
RUN_TIME = datetime(2024, 7, 15)
RUN_DATE = RUN_TIME.date()

# Cutoff dates for splitting the landing tables' history into delivery batches.
DELIVERY_CUTOFFS = (date(2024, 1, 1), date(2024, 4, 1))


def order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and clean the marketplace feed."""
    return clean_marketplace(read_landing(spark, sf_dir, "marketplace_feed"))


def invoice_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and clean the international feed without deduplicating it."""
    return clean_international(read_landing(spark, sf_dir, "international_feed"))


def detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the detail table from the marketplace feed."""
    return sales.sales_detail(order_lines(spark, sf_dir))


def daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily table from the marketplace feed."""
    return sales.daily_sales(detail(spark, sf_dir))


def international(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the international table from the international feed."""
    return sales.international_sales(invoice_lines(spark, sf_dir))


def training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature-engineered rows that have no missing feature values."""
    return filter_complete_rows(detail(spark, sf_dir))


def marketplace_export(spark: SparkSession, sf_dir: str) -> str:
    """Write the stored marketplace export as CSV files and return the folder path."""
    folder = f"{create_scratch_folder(spark, 'export').path}/marketplace"
    write_export(
        read_landing(spark, sf_dir, "marketplace_csv"), MARKETPLACE_LAYOUT, folder
    )
    return folder


def international_export(spark: SparkSession, sf_dir: str) -> str:
    """Write the stored international export as CSV files and return the folder path."""
    folder = f"{create_scratch_folder(spark, 'export').path}/international"
    write_export(
        read_landing(spark, sf_dir, "international_csv"), INTERNATIONAL_LAYOUT, folder
    )
    return folder


def prepare_export_folders(spark: SparkSession, sf_dir: str) -> list[str]:
    """Write the marketplace and international exports concurrently and return their paths in that order."""
    export_writers = marketplace_export, international_export
    return run_concurrently(
        spark, [partial(writer, spark, sf_dir) for writer in export_writers]
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new work folder."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))
