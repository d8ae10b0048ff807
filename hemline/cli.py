"""Command-line interface with one subcommand per job. Prints a JSON summary, or exits with status 1 on failure."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hemline.ml.boosted import BoostingSettings
from hemline.operators.corrections import ORDER_LINE_KEY
from hemline.plans import dashboard, etl, incremental, nightly, training
from hemline.queries.catalog import ready_made_queries
from hemline.runtime import build_session
from hemline.sources import csv_feeds, landing
from hemline.sources.archives import Archive
from hemline.sources.database import SETTING_PREFIX, Database, get_configured_database
from hemline.sources.model_store import ModelStore
from hemline.sources.tables import BucketedTable, MonthlyTable, Table
from hemline.sources.warehouse import (
    DAILY_TABLE,
    DETAIL_TABLE,
    INTERNATIONAL_TABLE,
    Warehouse,
    read_warehouse_table,
)
from hemline.streaming import jobs
from hemline.streaming.sinks import StreamSettings

log = logging.getLogger(__name__)

CommandSummary = dict[str, Any]

# Pass this instead of a warehouse path to make reports and training read from the session's configured database.
_JDBC_WAREHOUSE = "jdbc:"

_OPTIONS = {
    "marketplace": {
        "required": True,
        "help": "the marketplace CSV export: a file, folder or glob",
    },
    "international": {
        "required": True,
        "help": "the international CSV export: a file, folder or glob",
    },
    "updates": {
        "required": True,
        "help": "Parquet files with later exports of single order lines",
    },
    "warehouse": {
        "required": True,
        "help": f"the tables' folder; reports and training also take {_JDBC_WAREHOUSE}",
    },
    "archive": {
        "help": "the folder of dated CSV archives; a load without it archives nothing"
    },
    "models": {
        "required": True,
        "help": "the folder of models, metrics and category statistics",
    },
    "output": {"required": True, "help": "the folder to write to"},
    "inbox": {"required": True, "help": "the folder in which new files arrive"},
    "checkpoint": {
        "required": True,
        "help": "the folder in which the stream keeps its progress",
    },
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "batch-bytes": {
        "type": int,
        "default": StreamSettings.batch_bytes,
        "help": "the most input that a batch takes",
    },
    "buckets": {
        "type": int,
        "default": 16,
        "help": "the partitions of the stream's keyed table; keep it the same",
    },
    "declared-types": {
        "action": "store_true",
        "help": "limit text lengths and make quantities integers",
    },
    "name": {
        "required": True,
        "choices": sorted(ready_made_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "landing": {"required": True, "help": "the folder of raw landing tables"},
    "sql": {"required": True, "help": "a Spark SQL query"},
    "robust": {
        "action": "store_true",
        "help": "limit the pull of mistyped amounts and bulk lines",
    },
    "feed": {"required": True, "choices": ["marketplace", "international"]},
    "load-no": {
        "required": True,
        "type": int,
        "help": "the delivery's number; a repeat adds nothing",
    },
    "month": {
        "required": True,
        "type": lambda text: date.fromisoformat(f"{text}-01"),
        "help": "YYYY-MM",
    },
    "trees": {
        "type": int,
        "default": BoostingSettings.trees,
        "help": "the number of boosted trees",
    },
    "partitions": {
        "type": int,
        "default": BoostingSettings.partitions,
        "help": "the number of tasks that train",
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "the ISO date or time that names outputs; default: now",
    },
}


def _run_load(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Load both CSV feeds into the warehouse and archive them."""
    feed_paths = args.marketplace, args.international
    return asdict(
        etl.run_etl(
            spark, *feed_paths, args.warehouse, args.archive, args.run_time.date()
        )
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Write the eight dashboard reports."""
    reports = dashboard.refresh_dashboard(
        spark, _resolve_warehouse(spark, args), args.output
    )
    return {name: table.path for name, table in reports.items()}


def _query(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Run an ad hoc SQL query against the warehouse tables and write the result."""
    return {
        "rows": Table(spark, f"{args.output}/result").replace(
            Warehouse(spark, args.warehouse).sql(args.sql)
        )
    }


def _run_report(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Run a predefined query on a landing directory and write the result."""
    result_df = ready_made_queries()[args.name](spark, args.landing)
    return {"rows": Table(spark, f"{args.output}/{args.name}").replace(result_df)}


def _run_quarantine(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Quarantine the international records that a load rejects, with their rejection reasons."""
    raw_df = csv_feeds.read_export_lines(
        spark, args.international, csv_feeds.INTERNATIONAL_LAYOUT
    )
    return {
        "rows": etl.quarantine_international(
            raw_df, Table(spark, f"{args.output}/international_quarantine")
        )
    }


def _run_train(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Train and save the boosted revenue model, and export category statistics."""
    settings = BoostingSettings(trees=args.trees, partitions=args.partitions)
    return asdict(
        training.run_training(
            spark, _resolve_warehouse(spark, args), args.models, args.run_time, settings
        )
    )


def _run_train_linear(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Train and save the linear revenue model."""
    detail_df = read_warehouse_table(
        spark, _resolve_warehouse(spark, args), DETAIL_TABLE
    )
    return training.train_linear(
        detail_df, ModelStore(spark, args.models), args.run_time, robust=args.robust
    ).metrics


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Tune the boosted model's hyperparameters with cross-validation and save the best model."""
    detail_df = read_warehouse_table(
        spark, _resolve_warehouse(spark, args), DETAIL_TABLE
    )
    base_settings = BoostingSettings(partitions=args.partitions)
    _, best_model = training.tune_boosted(
        detail_df, ModelStore(spark, args.models), args.run_time, base=base_settings
    )
    return best_model.metrics


def _run_score(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Predict revenue for new order lines with the latest boosted model."""
    store = ModelStore(spark, args.models)
    predictions_table = Table(spark, f"{args.output}/predictions")
    return {
        "lines": training.score_order_lines(
            _read_updates(spark, args), store, predictions_table
        )
    }


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Load, train and refresh the dashboard; a rerun on the same date skips completed stages."""
    feed_paths = args.marketplace, args.international
    settings = BoostingSettings(trees=args.trees, partitions=args.partitions)
    return asdict(
        nightly.run_nightly(spark, *feed_paths, args.output, args.run_time, settings)
    )


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Restore a feed's tables from its latest archive."""
    restore = (
        etl.restore_marketplace
        if args.feed == "marketplace"
        else etl.restore_international
    )
    return {
        "rows": restore(Archive(spark, args.archive), Warehouse(spark, args.warehouse))
    }


def _publish(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Copy the warehouse tables to the database configured in the Spark session."""
    etl.publish_warehouse(
        Warehouse(spark, args.warehouse), _get_database(spark), args.declared_types
    )
    return {}


def _run_merge_daily(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Merge one marketplace batch into the daily table."""
    batch_df = csv_feeds.read_marketplace_csv(spark, args.marketplace)
    daily = Warehouse(spark, args.warehouse).daily
    return {"applied": incremental.merge_daily(batch_df, daily, f"load {args.load_no}")}


def _run_merge_international(
    spark: SparkSession, args: argparse.Namespace
) -> CommandSummary:
    """Merge the new sales from one batch into the international table."""
    batch_df = csv_feeds.read_international_csv(spark, args.international)
    incremental.merge_international(
        batch_df, Warehouse(spark, args.warehouse).international, args.load_no
    )
    return {}


def _run_correct(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Upsert order line updates into the detail table and restate the daily table."""
    warehouse = Warehouse(spark, args.warehouse)
    quarantine = Table(
        spark, f"{warehouse.root}/updates_without_key/{args.run_time:%Y%m%d_%H%M%S}"
    )
    months = incremental.upsert_detail(
        _read_updates(spark, args), warehouse.detail, quarantine, warehouse.daily
    )
    return {"months": months}


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Backfill one month of the detail and daily tables."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_df = csv_feeds.read_marketplace_csv(spark, args.marketplace)
    incremental.backfill_month(feed_df, warehouse.detail, args.month, warehouse.daily)
    return {}


def _run_stream_csv(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
    """Stream marketplace CSV files from a directory and append them to the detail table."""
    jobs.ingest_csv(
        args.inbox,
        Warehouse(spark, args.warehouse).detail,
        _build_stream_settings(args),
    ).awaitTermination()
    return {}


def _run_stream_corrections(
    spark: SparkSession, args: argparse.Namespace
) -> CommandSummary:
    """Stream order line updates from a directory and apply them to the detail and daily tables."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = _build_stream_settings(args)
    updates_df = (
        settings.reader(spark).schema(landing.MARKETPLACE_SCHEMA).parquet(args.inbox)
    )
    jobs.corrections(
        updates_df, warehouse.detail, settings, warehouse.daily
    ).awaitTermination()
    return {}


def _run_stream_scoring(
    spark: SparkSession, args: argparse.Namespace
) -> CommandSummary:
    """Stream order lines from a directory and score them with the latest linear model."""
    job = partial(jobs.revenue_scoring, store=ModelStore(spark, args.models))
    return _make_stream_command(job, "streamed_predictions")(spark, args)


def _run_stream_top_skus(
    spark: SparkSession, args: argparse.Namespace
) -> CommandSummary:
    """Stream order lines from a directory and publish the top SKUs."""
    return _make_stream_command(
        partial(jobs.top_skus, buckets=args.buckets), "top_skus", Table
    )(spark, args)


def _run_stream_line_state(
    spark: SparkSession, args: argparse.Namespace
) -> CommandSummary:
    """Stream updates from a directory and maintain the latest state of each order line."""
    factory = partial(BucketedTable, keys=ORDER_LINE_KEY, buckets=args.buckets)
    return _make_stream_command(jobs.order_line_state, "order_line_state", factory)(
        spark, args
    )


def _make_stream_command(
    job: Callable,
    name: str,
    factory: Callable[..., Table] = MonthlyTable,
    schema: str = landing.MARKETPLACE_SCHEMA,
) -> Callable[[SparkSession, argparse.Namespace], CommandSummary]:
    """Build a command that runs ``job`` on a Parquet file stream and writes to table ``name`` under ``--output``."""

    def run(spark: SparkSession, args: argparse.Namespace) -> CommandSummary:
        settings = _build_stream_settings(args)
        table = factory(spark, f"{args.output}/{name}")
        job(
            settings.reader(spark).schema(schema).parquet(args.inbox), table, settings
        ).awaitTermination()
        return {"table": table.path}

    run.__doc__ = job.__doc__
    return run


def _build_stream_settings(args: argparse.Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval, args.batch_bytes)


def _get_database(spark: SparkSession) -> Database:
    database = get_configured_database(spark)
    if database is None:
        raise ValueError(f"Name the database in the setting {SETTING_PREFIX}.url.")
    return database


def _resolve_warehouse(spark: SparkSession, args: argparse.Namespace) -> str | Database:
    return _get_database(spark) if args.warehouse == _JDBC_WAREHOUSE else args.warehouse


def _read_updates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(landing.MARKETPLACE_SCHEMA).parquet(args.updates)


_STREAM_OPTIONS = "inbox output checkpoint interval batch-bytes"

_COMMANDS = {
    "load": (_run_load, "marketplace international warehouse archive run-time"),
    "dashboard": (_run_dashboard, "warehouse output"),
    "query": (_query, "sql warehouse output"),
    "report": (_run_report, "name landing output"),
    "quarantine": (_run_quarantine, "international output"),
    "train": (_run_train, "warehouse models trees partitions run-time"),
    "train-linear": (_run_train_linear, "warehouse models robust run-time"),
    "tune": (_run_tune, "warehouse models partitions run-time"),
    "score": (_run_score, "updates models output"),
    "nightly": (
        _run_nightly,
        "marketplace international output trees partitions run-time",
    ),
    "restore": (_run_restore, "feed archive warehouse"),
    "publish": (_publish, "warehouse declared-types"),
    "merge-daily": (_run_merge_daily, "marketplace load-no warehouse"),
    "merge-international": (
        _run_merge_international,
        "international load-no warehouse",
    ),
    "correct": (_run_correct, "updates warehouse run-time"),
    "backfill": (_run_backfill, "marketplace month warehouse"),
    "stream-csv": (_run_stream_csv, "inbox warehouse checkpoint interval batch-bytes"),
    "stream-corrections": (
        _run_stream_corrections,
        "inbox warehouse checkpoint interval batch-bytes",
    ),
    "stream-daily": (
        _make_stream_command(jobs.daily_sales, DAILY_TABLE),
        _STREAM_OPTIONS,
    ),
    "stream-international": (
        _make_stream_command(
            jobs.international_sales,
            INTERNATIONAL_TABLE,
            schema=landing.INTERNATIONAL_SCHEMA,
        ),
        _STREAM_OPTIONS,
    ),
    "stream-top-skus": (_run_stream_top_skus, f"{_STREAM_OPTIONS} buckets"),
    "stream-health": (
        _make_stream_command(
            jobs.feed_health,
            "feed_health",
            partial(MonthlyTable, date_column=jobs.ARRIVAL_DATE),
        ),
        _STREAM_OPTIONS,
    ),
    "stream-line-state": (_run_stream_line_state, f"{_STREAM_OPTIONS} buckets"),
    "stream-scoring": (_run_stream_scoring, f"{_STREAM_OPTIONS} models"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hemline", description="Sales loads, reports, models and streams on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        help_text = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(job=job, run_time=datetime.now())
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command using ``spark`` or a new session, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hemline").setLevel(args.log_level)
    try:
        summary = args.job(spark or build_session(f"hemline {args.command}"), args)
    except Exception:
        log.exception("The command %s failed.", args.command)
        return 1
    print(json.dumps({"status": etl.SUCCESS, **summary}))
    return 0
