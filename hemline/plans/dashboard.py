"""Refresh the dashboard: eight small report tables that any BI tool can read."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.money import exact_total
from hemline.operators import reports
from hemline.runtime import run_concurrently
from hemline.sources.database import Database
from hemline.sources.tables import Table
from hemline.sources.warehouse import (
    DAILY_TABLE,
    DETAIL_TABLE,
    INTERNATIONAL_TABLE,
    read_warehouse_table,
)

log = logging.getLogger(__name__)


def refresh_dashboard(
    spark: SparkSession, warehouse: str | Database, output_root: str
) -> dict[str, Table]:
    """Write every report to ``output_root/<report>`` and return the report tables by name.

    ``warehouse`` is a directory or a database. If a table is missing, the job fails before overwriting any report.
    """
    daily, detail, international = (
        read_warehouse_table(spark, warehouse, table)
        for table in (DAILY_TABLE, DETAIL_TABLE, INTERNATIONAL_TABLE)
    )
    report_dfs = {
        "sales_kpis": reports.sales_kpis(daily),
        "daily_sales": reports.daily_timeline(daily),
        "top_categories": reports.top_categories(daily),
        "size_distribution": reports.size_distribution(detail),
        "international_daily_customer": reports.international_daily_customer(
            international
        ),
        "top_customers": reports.top_customers(international),
        "recent_breakdown": reports.recent_breakdown(detail),
        "top_skus": reports.top_skus(detail),
    }
    tables = {name: Table(spark, f"{output_root}/{name}") for name in report_dfs}
    row_counts = run_concurrently(
        spark, [partial(tables[name].replace, df) for name, df in report_dfs.items()]
    )
    log.info("Refreshed the dashboard: %s", dict(zip(report_dfs, row_counts)))
    return tables


def report_totals(report_tables: dict[str, Table]) -> DataFrame:
    """Return each report's ``row_count`` and total ``revenue`` for reconciliation."""
    totals = []
    for name, table in report_tables.items():
        df = table.read()
        revenue = exact_total("revenue" if "revenue" in df.columns else "total_revenue")
        totals.append(
            df.agg(
                F.lit(name).alias("report"),
                F.count("*").alias("row_count"),
                revenue.alias("revenue"),
            )
        )
    return reduce(DataFrame.unionByName, totals)
