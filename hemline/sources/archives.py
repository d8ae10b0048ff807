"""Dated CSV archives of the cleaned feeds, and CSV exports for end users.

Each is a directory of CSV files with headers. ``_schema.json`` is written last as the completion marker.
"""

import logging
import re
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hemline.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

MARKETPLACE_PREFIX = "marketplace_sales"
INTERNATIONAL_PREFIX = "international_sales"

_SCHEMA_FILE = "_schema.json"

# Escape quotes by doubling them, and preserve whitespace, backslashes and line breaks in values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df``, leaving it intact if the write fails. Part files preserve any sort order."""
    fs = HadoopFileSystem(df.sparkSession)
    fs.check_replaceable(path)
    with fs.replacing(path) as staging_path:
        df.write.options(**_CSV_OPTIONS).csv(staging_path)
        fs.write_json(f"{staging_path}/{_SCHEMA_FILE}", df.schema.jsonValue())


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_csv`. Empty strings become null; all other values round-trip."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(f"{path}/{_SCHEMA_FILE}"):
        raise FileNotFoundError(f"The CSV folder {path} is missing or half-written.")
    schema = StructType.fromJson(fs.read_json(f"{path}/{_SCHEMA_FILE}"))
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


class Archive:
    """Stores one ``{prefix}-{YYYYMMDD}`` directory per feed and run date. Disabled when ``root`` is None."""

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root

    def path(self, prefix: str, run_date: date) -> str:
        return f"{self.root}/{prefix}-{run_date:%Y%m%d}"

    def write(self, df: DataFrame, prefix: str, run_date: date) -> bool:
        """Overwrite only the archive for ``run_date``. Return whether it was written."""
        if self.root is None:
            log.info("Archiving is switched off; %s is not archived.", prefix)
            return False
        write_csv(df, self.path(prefix, run_date))
        return True

    def read(self, prefix: str, run_date: date) -> DataFrame:
        return read_csv(self.spark, self.path(prefix, run_date))

    def newest_date(self, prefix: str) -> date:
        """Return the run date of the feed's latest complete archive, parsed from the directory name."""
        fs = HadoopFileSystem(self.spark)
        for name in reversed(fs.names_in(self.root) if self.root else []):
            date_match = re.fullmatch(rf"{re.escape(prefix)}-([0-9]{{8}})", name)
            if date_match and fs.exists(f"{self.root}/{name}/{_SCHEMA_FILE}"):
                return datetime.strptime(date_match[1], "%Y%m%d").date()
        raise FileNotFoundError(
            f"There is no complete {prefix} archive in {self.root}."
        )
