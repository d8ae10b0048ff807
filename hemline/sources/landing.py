"""Landing zone for raw feed data, stored as one ``<name>.parquet`` dataset per table."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKETPLACE_SCHEMA = (
    "line_id bigint, order_id string, order_date string, status string, fulfilment string, sku string, "
    "asin string, category string, size string, qty double, amount double, b2b boolean, "
    "promotion_ids string, ship_city string, received_at timestamp_ntz"
)

INTERNATIONAL_SCHEMA = (
    "line_id bigint, invoice_date string, month_label string, customer string, style string, sku string, "
    "size string, pcs string, rate string, gross_amt string, received_at timestamp_ntz"
)

EXPORT_LINES_SCHEMA = "line_id bigint, csv_line string"

SCHEMAS = {
    "marketplace_feed": MARKETPLACE_SCHEMA,
    "marketplace_updates": MARKETPLACE_SCHEMA,
    "international_feed": INTERNATIONAL_SCHEMA,
    "marketplace_csv": EXPORT_LINES_SCHEMA,
    "international_csv": EXPORT_LINES_SCHEMA,
}


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read a landing table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{landing_dir}/{table}.parquet")


def received_before(day: date) -> Column:
    """Return a predicate matching rows received before the start of ``day``."""
    return F.col("received_at") < F.lit(day.isoformat()).cast("timestamp_ntz")


def split_into_deliveries(
    feed_df: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split a feed by ``received_at`` into one batch per cutoff (exclusive), plus one for the remaining rows."""
    predicates = [F.lit(False), *map(received_before, sorted(cutoffs)), F.lit(True)]
    return [
        feed_df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]
