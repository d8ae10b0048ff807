"""Process order line updates, each of which contains the full new state of an order and SKU pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.money import exact_total
from hemline.functions.parsing import nan_to_null
from hemline.operators.cleaning import clean_marketplace, filter_dated_rows, is_shipped
from hemline.operators.joins import LookupTable
from hemline.operators.sales import DAILY_KEY, sales_detail
from hemline.runtime import materialize_with_metric

ORDER_LINE_KEY = ("order_id", "sku")

_STATE_COLUMNS = (
    "line_id",
    "order_date",
    "status",
    "fulfilment",
    "category",
    "size",
    "qty",
    "amount",
    "b2b",
)
_CHANGE_TOLERANCE = 0.005


def has_complete_key() -> Column:
    """Return a predicate that is true when both ``order_id`` and ``sku`` are non-null."""
    return F.col("order_id").isNotNull() & F.col("sku").isNotNull()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``line_id`` per order and SKU. Supports streaming input."""
    return (
        updates.filter(has_complete_key())
        .groupBy(*ORDER_LINE_KEY)
        .agg(F.max_by(F.struct(*_STATE_COLUMNS), "line_id").alias("state"))
        .select(*ORDER_LINE_KEY, "state.*")
    )


class Corrections:
    """Deletes and inserts for the detail table, derived from :func:`get_latest_updates`.

    ``superseded`` is a lookup table of the keys to delete, and ``inserted`` holds the replacement detail
    rows. Lines that are no longer shipped have no replacement. ``in_range`` is a predicate that matches
    every superseded line and lets a Parquet scan skip row groups outside the updated order ID range.
    """

    def __init__(self, latest_updates: DataFrame):
        latest_updates, (min_id, max_id) = materialize_with_metric(
            latest_updates, F.array(F.min("order_id"), F.max("order_id"))
        )
        self.in_range = F.col("order_id").between(min_id, max_id)
        self.superseded = LookupTable(
            latest_updates.select(*ORDER_LINE_KEY, F.lit(True).alias("superseded")),
            ORDER_LINE_KEY,
        )
        self.inserted = sales_detail(clean_marketplace(latest_updates))

    def apply(self, detail: DataFrame) -> DataFrame:
        """Return the detail rows with the updates applied. This operation is idempotent."""
        return self.superseded.join(detail, "left_anti").unionByName(self.inserted)


def daily_restatement(detail: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old and new metrics for each daily row that the updates add, remove or change.

    Both versions are aggregated in a single scan of the detail table.
    """
    corrections = Corrections(get_latest_updates(updates))
    existing = corrections.superseded.join(detail, "left").select(
        *detail.columns,
        F.lit(True).alias("in_old"),
        F.col("superseded").isNull().alias("in_new"),
    )
    inserted = corrections.inserted.withColumns(
        {"in_old": F.lit(False), "in_new": F.lit(True)}
    )
    daily = (
        filter_dated_rows(existing.unionByName(inserted))
        .groupBy(*DAILY_KEY)
        .agg(*_daily_metrics("old"), *_daily_metrics("new"))
    )

    def has_changed(metric: str) -> Column:
        return (
            F.abs(F.col(f"new_{metric}") - F.col(f"old_{metric}")) > _CHANGE_TOLERANCE
        )

    change_type = (
        F.when(F.col("old_orders").isNull(), "added")
        .when(F.col("new_orders").isNull(), "removed")
        .when(
            has_changed("orders") | has_changed("revenue") | has_changed("quantity"),
            "changed",
        )
    )
    metrics = [
        f"{version}_{metric}"
        for metric in ("revenue", "quantity", "orders")
        for version in ("old", "new")
    ]
    return daily.select(*DAILY_KEY, change_type.alias("change_type"), *metrics).filter(
        F.col("change_type").isNotNull()
    )


def _daily_metrics(version: str) -> list[Column]:
    """Build the daily aggregates for ``version``. They are null for groups with no rows in that version."""
    in_version = f"in_{version}"
    metrics = {
        "revenue": exact_total("amount", where=in_version),
        "quantity": exact_total("quantity", where=in_version),
        "orders": F.expr(f"count(order_id) FILTER (WHERE {in_version})"),
    }
    return [
        F.when(F.bool_or(in_version), metric).alias(f"{version}_{name}")
        for name, metric in metrics.items()
    ]


def status_transitions(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Count updated order lines and sum their latest amounts per old and new status.

    ``is_new`` flags lines that are missing from the feed. The inputs are combined with a union and a
    single aggregation instead of a join.
    """

    def select_state(df: DataFrame, alias: str) -> DataFrame:
        state = F.struct("line_id", "status", nan_to_null("amount").alias("amount"))
        return df.filter(has_complete_key()).select(*ORDER_LINE_KEY, state.alias(alias))

    updated_lines = (
        select_state(feed, "old")
        .unionByName(select_state(updates, "new"), allowMissingColumns=True)
        .groupBy(*ORDER_LINE_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(F.col("new").isNotNull())
    )
    return updated_lines.groupBy(
        F.col("old").isNull().alias("is_new"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
    ).agg(F.count("*").alias("line_count"), exact_total("new.amount").alias("amount"))


def order_line_states(updates: DataFrame) -> DataFrame:
    """Return the latest state and the number of ``versions`` of each order line.

    Supports streaming input. Updates are deduplicated by ``line_id`` first, so each line needs only a
    counter rather than a list of its versions.
    """
    state = F.struct(
        "line_id",
        "status",
        nan_to_null("qty").alias("qty"),
        nan_to_null("amount").alias("amount"),
        is_shipped().alias("is_shipped"),
    )
    return (
        updates.filter(has_complete_key())
        .select("line_id", *ORDER_LINE_KEY, state.alias("state"))
        .dropDuplicates(["line_id"])
        .groupBy(*ORDER_LINE_KEY)
        .agg(
            F.max_by("state", "line_id").alias("state"), F.count("*").alias("versions")
        )
        .select(*ORDER_LINE_KEY, "state.*", "versions")
    )
