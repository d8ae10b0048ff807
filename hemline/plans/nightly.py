"""Nightly pipeline: load the feeds, train the model and refresh the dashboard."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from hemline.ml.boosted import BoostingSettings
from hemline.plans.dashboard import refresh_dashboard
from hemline.plans.etl import SUCCESS, run_etl
from hemline.plans.training import run_training
from hemline.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlySummary:
    """Key metrics from each stage; ``total_revenue`` is the dashboard's main KPI."""

    status: str
    total_records: int
    categories_analyzed: int
    total_revenue: float | None
    model_test_r2: float | None


def run_nightly(
    spark: SparkSession,
    marketplace_path: str,
    international_path: str,
    root: str,
    run_time: datetime,
    settings: BoostingSettings = BoostingSettings(),
) -> NightlySummary:
    """Run the three stages, writing to ``warehouse``, ``archive``, ``models`` and ``reports`` under ``root``.

    Each completed stage writes its summary to ``runs/{YYYYMMDD}``. A failure stops the pipeline,
    and a rerun for the same date resumes from the failed stage.
    """
    fs = HadoopFileSystem(spark)
    warehouse = f"{root}/warehouse"

    def run_once(stage: str, stage_fn: Callable[[], dict[str, Any]]) -> dict[str, Any]:
        summary_path = f"{root}/runs/{run_time:%Y%m%d}/{stage}.json"
        if fs.exists(summary_path):
            log.info("The %s stage has already finished for this date.", stage)
        else:
            fs.write_json(summary_path, stage_fn())
        return fs.read_json(summary_path)

    def load() -> dict[str, Any]:
        feed_paths = marketplace_path, international_path
        return asdict(
            run_etl(spark, *feed_paths, warehouse, f"{root}/archive", run_time.date())
        )

    def train() -> dict[str, Any]:
        return asdict(
            run_training(spark, warehouse, f"{root}/models", run_time, settings)
        )

    def report() -> dict[str, Any]:
        return (
            refresh_dashboard(spark, warehouse, f"{root}/reports")["sales_kpis"]
            .read()
            .first()
            .asDict()
        )

    etl_summary = run_once("load", load)
    training_summary = run_once("train", train)
    kpis = run_once("report", report)
    return NightlySummary(
        SUCCESS,
        etl_summary["total_records"],
        training_summary["categories_analyzed"],
        kpis["total_revenue"],
        training_summary["model_test_r2"],
    )
