"""The three warehouse tables, written by load jobs and read by reports and model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.runtime import to_nullable_schema
from hemline.sources.database import Database
from hemline.sources.tables import MonthlyTable

DAILY_TABLE = "marketplace_daily_sales"
DETAIL_TABLE = "marketplace_sales_detail"
INTERNATIONAL_TABLE = "international_sales"

DAILY_SCHEMA = "date date, category string, total_revenue double, total_quantity double, order_count bigint"

# line_id links a stored line to its source feed and keeps its train/test assignment stable.
DETAIL_SCHEMA = (
    "order_id string, date date, sku string, category string, size string, quantity double, "
    "amount double, status string, fulfilment string, b2b boolean, line_id bigint"
)

INTERNATIONAL_SCHEMA = (
    "date date, customer string, sku string, quantity double, revenue double"
)

_SCHEMAS = {
    DAILY_TABLE: DAILY_SCHEMA,
    DETAIL_TABLE: DETAIL_SCHEMA,
    INTERNATIONAL_TABLE: INTERNATIONAL_SCHEMA,
}


class Warehouse:
    """The warehouse tables under a common root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.daily = MonthlyTable(spark, f"{self.root}/{DAILY_TABLE}")
        self.detail = MonthlyTable(spark, f"{self.root}/{DETAIL_TABLE}")
        self.international = MonthlyTable(spark, f"{self.root}/{INTERNATIONAL_TABLE}")

    def create_tables(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        self.daily.create(DAILY_SCHEMA)
        self.detail.create(DETAIL_SCHEMA)
        self.international.create(INTERNATIONAL_SCHEMA)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement, registering the warehouse tables it references as temporary views.

        Each view includes the partition column ``year_month`` (e.g. 202405). Filter on it to prune partitions.
        """
        tables = {
            DAILY_TABLE: self.daily,
            DETAIL_TABLE: self.detail,
            INTERNATIONAL_TABLE: self.international,
        }
        for name, table in tables.items():
            if name in statement.lower():
                table.scan().createOrReplaceTempView(name)
        return self.spark.sql(statement)


def read_warehouse_table(
    spark: SparkSession, warehouse: str | Database, table_name: str
) -> DataFrame:
    """Read a warehouse table from a directory or a database, which may have been loaded externally.

    Database columns are cast to the warehouse schema. If the detail table has no ``line_id``, a row hash
    is used instead so that train/test assignment stays stable across reads.
    """
    if not isinstance(warehouse, Database):
        return MonthlyTable(spark, f"{warehouse}/{table_name}").read()
    df = warehouse.read_table(spark, table_name)
    available_fields = [
        field
        for field in to_nullable_schema(_SCHEMAS[table_name])
        if field.name in df.columns
    ]
    df = df.select(
        *(F.col(field.name).cast(field.dataType) for field in available_fields)
    )
    if table_name == DETAIL_TABLE and "line_id" not in df.columns:
        return df.withColumn("line_id", F.xxhash64(*df.columns))
    return df
