"""Full load of two CSV feeds into three warehouse tables and two dated archives.

Every output is fully overwritten and marked complete only at the end, so an interrupted run can
safely be retried with the same run date.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from hemline.operators import declared, quality, sales
from hemline.operators.cleaning import UNKNOWN, clean_international, clean_marketplace
from hemline.runtime import run_concurrently, materialize, staged
from hemline.sources import csv_feeds
from hemline.sources.archives import INTERNATIONAL_PREFIX, MARKETPLACE_PREFIX, Archive
from hemline.sources.database import Database
from hemline.sources.tables import Table
from hemline.sources.warehouse import (
    DAILY_TABLE,
    DETAIL_TABLE,
    INTERNATIONAL_TABLE,
    Warehouse,
)

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"


@dataclass(frozen=True)
class EtlSummary:
    """Row counts written by a run. ``total_records`` is detail plus international."""

    status: str
    daily_records: int
    detail_records: int
    international_records: int
    total_records: int
    run_date: str


def run_etl(
    spark: SparkSession,
    marketplace_path: str,
    international_path: str,
    warehouse_root: str,
    archive_root: str | None,
    run_date: date,
) -> EtlSummary:
    """Load both feeds. Nothing is written if either is missing; ``archive_root=None`` disables archiving."""
    for path in (marketplace_path, international_path):
        csv_feeds.list_feed_files(spark, path)
    warehouse = Warehouse(spark, warehouse_root)
    archive = Archive(spark, archive_root)
    warehouse.create_tables()
    n_daily, n_detail = load_marketplace(marketplace_path, warehouse, archive, run_date)
    n_international = load_international(
        international_path, warehouse, archive, run_date
    )
    summary = EtlSummary(
        SUCCESS,
        n_daily,
        n_detail,
        n_international,
        n_detail + n_international,
        run_date.isoformat(),
    )
    log.info("%s", summary)
    return summary


def load_marketplace(
    path: str, warehouse: Warehouse, archive: Archive, run_date: date
) -> tuple[int, int]:
    """Overwrite the daily and detail tables from a CSV export, archive it, and return both row counts.

    The export is parsed once, in full, before anything is overwritten, so a malformed record leaves the
    existing tables unchanged.
    """
    feed = csv_feeds.read_marketplace_csv(warehouse.spark, path)
    observation = Observation()
    with staged(
        clean_marketplace(
            feed.observe(observation, *quality.marketplace_stage_counts())
        )
    ) as cleaned:
        _log_audit("marketplace", observation)
        writes = [
            partial(store_marketplace, cleaned, warehouse),
            partial(archive.write, cleaned, MARKETPLACE_PREFIX, run_date),
        ]
        return run_concurrently(warehouse.spark, writes)[0]


def load_international(
    path: str, warehouse: Warehouse, archive: Archive, run_date: date
) -> int:
    """Overwrite the international table from a CSV export, archive it with duplicates, and return the row count."""
    feed = csv_feeds.read_international_csv(warehouse.spark, path)
    observation = Observation()
    with staged(
        clean_international(
            feed.observe(observation, *quality.international_stage_counts())
        )
    ) as cleaned:
        _log_audit("international", observation)
        writes = [
            partial(store_international, cleaned, warehouse),
            partial(archive.write, cleaned, INTERNATIONAL_PREFIX, run_date),
        ]
        return run_concurrently(warehouse.spark, writes)[0]


def store_marketplace(cleaned: DataFrame, warehouse: Warehouse) -> tuple[int, int]:
    """Overwrite the daily and detail tables from cleaned order lines and return their row counts.

    The daily table is aggregated from the stored detail table, which is cheaper than cleaning the feed
    a second time and keeps the two consistent.
    """
    n_detail = warehouse.detail.replace(sales.sales_detail(cleaned))
    n_daily = warehouse.daily.replace(sales.daily_sales(warehouse.detail.read()))
    log.info("Stored %d daily rows and %d order lines.", n_daily, n_detail)
    return n_daily, n_detail


def store_international(cleaned: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the international table with deduplicated invoice lines and return the number written.

    A batch with no valid rows more likely indicates a broken export than zero sales, so it
    leaves the table unchanged.
    """
    deduplicated = sales.international_sales(cleaned)
    if cleaned.isEmpty():
        warehouse.international.create(deduplicated.schema)
        log.warning(
            "The international delivery has no valid row; the stored table is left unchanged."
        )
        return 0
    row_count = warehouse.international.replace(deduplicated)
    log.info("Stored %d international sales after de-duplication.", row_count)
    return row_count


def restore_international(archive: Archive, warehouse: Warehouse) -> int:
    """Rebuild the international table from the latest complete archive, without reading the feed."""
    return store_international(
        archive.read(INTERNATIONAL_PREFIX, archive.newest_date(INTERNATIONAL_PREFIX)),
        warehouse,
    )


def restore_marketplace(archive: Archive, warehouse: Warehouse) -> tuple[int, int]:
    """Rebuild the daily and detail tables from the latest complete archive, without reading the feed.

    CSV can't distinguish an empty category or size from null, so both are restored as unknown.
    """
    lines = archive.read(MARKETPLACE_PREFIX, archive.newest_date(MARKETPLACE_PREFIX))
    return store_marketplace(lines.fillna(UNKNOWN, ["category", "size"]), warehouse)


def quarantine_international(records: DataFrame, quarantine: Table) -> int:
    """Quarantine the parsed records that the international load rejects, with reasons, and return their count."""
    return quarantine.replace(quality.discarded_invoice_lines(records))


def load_declared(
    order_lines: DataFrame, invoice_lines: DataFrame, root: str
) -> DataFrame:
    """Load cleaned feeds, enforcing string lengths and integer quantities, and return the constraint violations.

    Valid rows are written to ``detail`` and ``international``. Invalid rows are written unchanged to
    ``detail_rejects`` and ``international_rejects``.
    """
    spark = order_lines.sparkSession

    def load_table(constraints: declared.TableConstraints, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{root}/{constraints.name}")
        rejects = Table(spark, f"{root}/{constraints.name}_rejects")
        valid = constraints.fitting(df)
        invalid = constraints.misfits(df)
        table.create(valid.schema)
        n_loaded, n_rejected = run_concurrently(
            spark, [partial(table.replace, valid), partial(rejects.replace, invalid)]
        )
        log.info(
            "Loaded %d rows into %s and set %d aside.",
            n_loaded,
            constraints.name,
            n_rejected,
        )
        return constraints.problem_list(rejects.read())

    deduplicated = sales.international_sales(invoice_lines, keep_line_id=True)
    loads = [
        lambda: load_table(
            declared.DETAIL_CONSTRAINTS, sales.sales_detail(order_lines)
        ),
        lambda: load_table(
            declared.INTERNATIONAL_CONSTRAINTS, materialize(deduplicated)
        ),
    ]
    detail_violations, international_violations = run_concurrently(spark, loads)
    return detail_violations.unionByName(international_violations)


def publish_warehouse(
    warehouse: Warehouse, database: Database, declared_types: bool = False
) -> None:
    """Overwrite a relational database's copies of the three tables, for SQL-only clients.

    With ``declared_types``, the two line-level tables use length-limited strings and integer quantities,
    and rows that violate these constraints are written unchanged to ``<table>_rejects``.
    """
    database.replace_table(DAILY_TABLE, warehouse.daily.read())
    for table, df, constraints in (
        (
            DETAIL_TABLE,
            warehouse.detail.read().drop("line_id"),
            declared.DETAIL_CONSTRAINTS,
        ),
        (
            INTERNATIONAL_TABLE,
            warehouse.international.read().drop("line_id"),
            declared.INTERNATIONAL_CONSTRAINTS,
        ),
    ):
        if declared_types:
            database.replace_table(
                f"{table}_rejects", constraints.misfits(df).drop("problems")
            )
            database.replace_table(
                table, constraints.fitting(df), constraints.column_types()
            )
        else:
            database.replace_table(table, df)


def _log_audit(feed_name: str, observation: Observation) -> None:
    previous_count = observation.get["read"]
    for stage, count in observation.get.items():
        log.info(
            "%s feed, stage %s: %d rows kept, %d removed.",
            feed_name,
            stage,
            count,
            previous_count - count,
        )
        previous_count = count
