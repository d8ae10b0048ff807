"""Incremental updates between full loads. Each job touches only the affected files or month partitions."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.dates import month_start
from hemline.operators import sales
from hemline.operators.cleaning import clean_international, clean_marketplace
from hemline.operators.corrections import (
    Corrections,
    has_complete_key,
    get_latest_updates,
)
from hemline.operators.joins import join_on_keys
from hemline.runtime import run_concurrently
from hemline.sources.tables import (
    LoadId,
    MonthlyTable,
    Table,
    month_partition_value,
    partition_of,
)
from hemline.sources.warehouse import DAILY_SCHEMA, INTERNATIONAL_SCHEMA

log = logging.getLogger(__name__)


def merge_daily(batch: DataFrame, daily: MonthlyTable, load_name: str) -> bool:
    """Merge a batch of raw order lines into the daily table, adding late-arriving lines to their order dates.

    ``load_name`` is recorded with the change for idempotency. Returns False without merging if already applied.
    """
    daily.create(DAILY_SCHEMA)
    daily.recover()
    if daily.has_applied(LoadId(load_name)):
        log.info("The load %s is already in the daily table.", load_name)
        return False
    incoming, months = daily.prepare(
        sales.daily_sales(sales.sales_detail(clean_marketplace(batch)))
    )
    daily.replace_partitions(
        sales.merge_daily_sales(daily.read(months), incoming), months, LoadId(load_name)
    )
    return True


def merge_international(
    batch: DataFrame, international: MonthlyTable, load_no: int
) -> None:
    """Append sales whose (date, customer, SKU) key is not yet in the table; replaying a batch adds nothing.

    If this job creates the table, it includes a ``load_no`` column identifying the load that wrote each row.
    """
    international.create(f"{INTERNATIONAL_SCHEMA}, load_no int")
    international.recover()
    incoming, months = international.prepare(
        sales.international_sales(clean_international(batch))
    )
    if not months:
        log.warning(
            "International load %d has no valid row; the stored table is left unchanged.",
            load_no,
        )
        return
    existing_keys = international.read(months).select(*sales.INVOICE_KEY)
    new_rows = join_on_keys(incoming, existing_keys, sales.INVOICE_KEY, "left_anti")
    international.append(new_rows.withColumn("load_no", F.lit(load_no)))


def upsert_earliest_invoice_lines(
    batch: DataFrame, international: MonthlyTable
) -> None:
    """Upsert sales that have a new key, or a lower ``line_id`` than the existing row for their key."""
    international.recover()
    incoming, months = international.prepare(
        sales.international_sales(clean_international(batch), True)
    )
    existing = international.read(months).select(
        *sales.INVOICE_KEY, F.col("line_id").alias("stored_line")
    )
    joined = join_on_keys(incoming, existing, sales.INVOICE_KEY, "left")
    upserts = joined.filter("stored_line IS NULL OR line_id < stored_line").drop(
        "stored_line"
    )
    international.upsert(upserts, sales.INVOICE_KEY)


def upsert_detail(
    updates: DataFrame,
    detail: MonthlyTable,
    quarantine: Table,
    daily: MonthlyTable | None = None,
) -> list[int]:
    """Upsert later exports into the detail table and return the affected months.

    An update replaces all existing lines for its order and SKU, across all partitions. Updates
    missing either key go to ``quarantine``. If ``daily`` is given, its affected months are recomputed too.
    """
    actions = [
        partial(quarantine.replace, updates.filter(~has_complete_key())),
        partial(apply_corrections, get_latest_updates(updates), detail, daily),
    ]
    n_quarantined, months = run_concurrently(detail.spark, actions)
    log.info(
        "Changed %d months of the detail table and set %d updates aside.",
        len(months),
        n_quarantined,
    )
    return months


def apply_corrections(
    newest: DataFrame, detail: MonthlyTable, daily: MonthlyTable | None = None
) -> list[int]:
    """Apply one update per order and SKU, rewriting only files with matching lines. Returns the affected months."""
    detail.recover()
    corrections = Corrections(newest)
    files = detail.files_holding(
        corrections.superseded, detail.scan().filter(corrections.in_range)
    )
    insert_partitions = (
        corrections.inserted.select(detail.partition()).distinct().collect()
    )
    months = sorted(
        {*map(partition_of, files), *(month for (month,) in insert_partitions)}
    )
    # Write the daily table first: if the job fails between writes, a rerun finds the same months to recompute.
    if daily:
        _recompute_daily_partitions(
            corrections.apply(detail.read(months)), months, daily
        )
    detail.replace_files(corrections.apply(detail.read_files(files)), files)
    return months


def backfill_month(
    feed: DataFrame,
    detail: MonthlyTable,
    month: date,
    daily: MonthlyTable | None = None,
) -> None:
    """Overwrite one month partition of the detail table, and of ``daily`` if given, from the raw feed."""
    lines = sales.sales_detail(clean_marketplace(feed)).filter(
        month_start() == month.replace(day=1)
    )
    months = [month_partition_value(month)]
    detail.replace_partitions(lines, months)
    if daily:
        _recompute_daily_partitions(detail.read(months), months, daily)


def _recompute_daily_partitions(
    lines: DataFrame, months: list[int], daily: MonthlyTable
) -> None:
    daily.create(DAILY_SCHEMA)
    daily.replace_partitions(sales.daily_sales(lines), months)
