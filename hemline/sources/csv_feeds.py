"""CSV export readers: strict for marketplace order lines, permissive for international invoice lines.

An export is a file, directory or glob. Its files share the same header, with columns in any
order. Records are single-line, so Spark can split a large file across many tasks.
"""

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from hemline.functions.parsing import (
    is_number,
    parse_flag,
    parse_number,
    without_null_tokens,
)
from hemline.operators.joins import LookupTable
from hemline.runtime import create_local_dataframe


class HeaderError(ValueError):
    """Raised when a feed file's header is missing or doesn't match the expected layout."""


@dataclass(frozen=True)
class CsvLayout:
    """Maps an export's default header to column names and lists its optional columns."""

    columns: Mapping[str, str]
    optional: tuple[str, ...]

    @property
    def header(self) -> list[str]:
        return list(self.columns)

    def column_names(self, header: Sequence[str]) -> list[str]:
        """Validate a header and map it to column names, ignoring case and punctuation. Unknown columns are kept."""
        column_mapping = {
            _to_snake_case(title): name for title, name in self.columns.items()
        }
        names = [
            column_mapping.get(title, title) for title in map(_to_snake_case, header)
        ]
        missing = [
            title
            for title, name in self.columns.items()
            if name not in (*names, *self.optional)
        ]
        if missing:
            raise HeaderError(f"The CSV header lacks the columns {missing}.")
        if "" in names or len(set(names)) < len(names):
            raise HeaderError(
                f"The CSV header has unnamed or repeated columns: {list(header)}."
            )
        return names


MARKETPLACE_LAYOUT = CsvLayout(
    {
        "Order ID": "order_id",
        "Date": "order_date",
        "Status": "status",
        "Fulfilment": "fulfilment",
        "SKU": "sku",
        "ASIN": "asin",
        "Category": "category",
        "Size": "size",
        "Qty": "qty",
        "Amount": "amount",
        "B2B": "b2b",
        "Promotion IDs": "promotion_ids",
        "Ship City": "ship_city",
    },
    optional=("asin", "promotion_ids", "ship_city"),
)

INTERNATIONAL_LAYOUT = CsvLayout(
    {
        "DATE": "invoice_date",
        "Months": "month_label",
        "CUSTOMER": "customer",
        "Style": "style",
        "SKU": "sku",
        "Size": "size",
        "PCS": "pcs",
        "RATE": "rate",
        "GROSS AMT": "gross_amt",
    },
    optional=("month_label", "style", "size"),
)

# Spark stores the raw line in this column when its field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_ragged_line"

# Disable column pruning so corrupt record detection doesn't depend on which columns are selected.
_RECORD_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
}
_FILE_OPTIONS = {**_RECORD_OPTIONS, "header": "true", "enforceSchema": "false"}

_QUOTED_FIELD = r'(?<=^|,)(?:"[^"]*+")++'
_VISIBLE_CHARACTER = r"[^\x00-\x20\p{IsWhite_Space}]"

# monotonically_increasing_id() stores the per-partition row index in its low 33 bits, which fit in ten digits.
_ROW_BITS = 33
_ROW_DIGITS = 10
# line_id is a decimal that packs the file index, the split's byte offset and the per-partition row index.
_POSITION_DIGITS = 16 + _ROW_DIGITS


def list_feed_files(spark: SparkSession, path: str) -> list[str]:
    """List an export's files in natural sort order (``part-2`` before ``part-10``), which defines read order."""
    try:
        files = spark.read.text(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    if not files:
        raise FileNotFoundError(f"There is no feed file at {path}.")
    return sorted(
        files,
        key=lambda file: (
            re.sub("[0-9]+", lambda match: match[0].zfill(20), file),
            file,
        ),
    )


def read_marketplace_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed, uncleaned order lines. Surplus fields or a non-numeric Qty or Amount fail the job.

    The export has no line IDs, so ``line_id`` is a hash of the record. It stays the same from one
    night's export to the next, and exact repeats share it.
    """
    header = _parse_csv_line(_read_first_line(spark, list_feed_files(spark, path)[0]))
    raw_df = (
        spark.read.schema(_build_string_schema(header))
        .options(**_FILE_OPTIONS)
        .csv(path)
    )
    return _parse_order_lines(_records(raw_df, header, MARKETPLACE_LAYOUT))


def stream_marketplace_csv(
    reader: DataStreamReader, path: str, header: Sequence[str] | None = None
) -> DataFrame:
    """Streaming version of :func:`read_marketplace_csv`. All files must have the same ``header``."""
    header = header or MARKETPLACE_LAYOUT.header
    raw_df = (
        reader.schema(_build_string_schema(header)).options(**_FILE_OPTIONS).csv(path)
    )
    return _parse_order_lines(_records(raw_df, header, MARKETPLACE_LAYOUT))


def read_international_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines as strings, dropping records with extra fields and padding short ones with nulls.

    ``line_id`` increases in read order, with gaps, so deduplication can keep the first occurrence.
    """
    files = list_feed_files(spark, path)
    header = _parse_csv_line(_read_first_line(spark, files[0]))
    raw_df = (
        spark.read.schema(_build_string_schema(header))
        .options(**_FILE_OPTIONS)
        .csv(path)
    )
    records_df = _records(_add_line_id(raw_df, files), header, INTERNATIONAL_LAYOUT)
    return records_df.filter(~F.col("has_surplus")).drop("has_surplus")


def read_export_lines(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read an export and parse it with :func:`split_lines`, keeping the raw line with each record.

    Only the first non-blank line of each file is a header. Repeated headers are treated as records.
    """
    files = list_feed_files(spark, path)
    lines_df = _add_line_id(spark.read.text(path), files).withColumnRenamed(
        "value", "csv_line"
    )
    by_file = lines_df.filter(F.col("csv_line").rlike(_VISIBLE_CHARACTER)).groupBy(
        F.floor("line_id", -_POSITION_DIGITS)
    )
    headers = LookupTable(
        by_file.agg(F.min("line_id").alias("line_id")).select("line_id"), ["line_id"]
    )
    return split_lines(
        headers.join(lines_df, "left_anti"),
        layout,
        _parse_csv_line(_read_first_line(spark, files[0])),
    )


def split_lines(
    lines_df: DataFrame, layout: CsvLayout, header: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``csv_line`` into string columns using the file readers' rules, and add the ``has_surplus`` flag."""
    header = header or layout.header
    fields = F.from_csv(
        "csv_line", _build_string_schema(header).toDDL(), _RECORD_OPTIONS
    )
    # inline() parses each line once; direct struct field access would re-parse it in every downstream filter.
    parsed_df = lines_df.filter(F.col("csv_line").rlike(_VISIBLE_CHARACTER)).select(
        F.inline(F.array(fields)), "*"
    )
    return _records(parsed_df, header, layout)


def write_export(
    lines_df: DataFrame, layout: CsvLayout, path: str, files: int | None = None
) -> None:
    """Write raw ``csv_line`` values as a CSV export, ordered by ``line_id``, with a header in each file."""
    # Add a blank line so an empty export still produces a file with a header.
    blank_df = create_local_dataframe(
        lines_df.sparkSession, [{"csv_line": ""}], "line_id bigint, csv_line string"
    )
    lines_df = lines_df.select("line_id", "csv_line").unionByName(blank_df)
    partitioned_df = (
        lines_df.repartitionByRange(files, "line_id")
        if files
        else lines_df.repartitionByRange("line_id")
    )
    header_line = F.when(_row_index_in_partition() == 0, ",".join(layout.header))
    output_df = partitioned_df.sortWithinPartitions("line_id").select(
        F.concat_ws("\n", header_line, "csv_line")
    )
    output_df.write.option("maxRecordsPerFile", 0).text(path)


def _to_snake_case(title: str) -> str:
    return re.sub(r"\W+", "_", title.lower()).strip("_")


def _read_first_line(spark: SparkSession, file_uri: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(
        spark._jvm.java.net.URI(file_uri)
    ).toString()
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    first_row = (
        spark.read.text(escaped_path)
        .filter(F.col("value").rlike(_VISIBLE_CHARACTER))
        .first()
    )
    if first_row is None:
        raise HeaderError(f"The feed file {path} has no header.")
    return first_row.value


def _parse_csv_line(line: str) -> list[str]:
    return next(csv.reader([line]))


def _build_string_schema(header: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField(title, StringType())
            for title in (*header, _CORRUPT_RECORD_COLUMN)
        ]
    )


def _records(raw_df: DataFrame, header: Sequence[str], layout: CsvLayout) -> DataFrame:
    """Rename CSV columns, convert null tokens to null and flag extra fields. Trailing non-CSV columns pass through."""
    names = layout.column_names(header)
    passthrough_cols = raw_df.columns[len(names) + 1 :]
    ordered_cols = [name for name in layout.columns.values() if name in names]
    ordered_cols += [name for name in names if name not in ordered_cols]
    n_commas = F.regexp_count(
        F.regexp_replace(_CORRUPT_RECORD_COLUMN, _QUOTED_FIELD, ""), F.lit(",")
    )
    # A corrupt record has extra fields if its last expected field is non-null; otherwise count unquoted commas.
    has_surplus = F.col(_CORRUPT_RECORD_COLUMN).isNotNull() & (
        F.col(names[-1]).isNotNull() | (n_commas >= len(names))
    )
    return (
        raw_df.toDF(*names, _CORRUPT_RECORD_COLUMN, *passthrough_cols)
        .filter(
            F.col(_CORRUPT_RECORD_COLUMN).isNull()
            | F.col(_CORRUPT_RECORD_COLUMN).rlike(_VISIBLE_CHARACTER)
        )
        .select(*passthrough_cols, *map(without_null_tokens, ordered_cols), has_surplus)
        .toDF(*passthrough_cols, *ordered_cols, "has_surplus")
    )


def _parse_order_lines(records_df: DataFrame) -> DataFrame:
    error_reason = (
        F.when(F.col("has_surplus"), "surplus fields")
        .when(~is_number("qty"), "a non-numeric Qty")
        .when(~is_number("amount"), "a non-numeric Amount")
    )
    message = F.format_string(
        "A marketplace record of order %s has %s.", "order_id", error_reason
    )
    # Assert in a filter so every record is validated regardless of downstream column pruning.
    validated_df = records_df.filter(
        F.assert_true(error_reason.isNull(), message).isNull()
    ).drop("has_surplus")
    return validated_df.select(
        F.xxhash64(*validated_df.columns).alias("line_id"), "*"
    ).withColumns(
        {
            "qty": parse_number("qty"),
            "amount": parse_number("amount"),
            "b2b": parse_flag("b2b"),
        }
    )


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def _add_line_id(raw_df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Add a ``line_id`` ordered by file, split and row, without a shuffle or a second scan."""
    rank_rows = ({"file": file, "_rank": rank} for rank, file in enumerate(files))
    file_ranks = create_local_dataframe(
        raw_df.sparkSession, rank_rows, "file string, _rank bigint"
    )
    file_ranks = LookupTable(
        file_ranks.select(F.xxhash64("file").alias("_file"), "_rank"), ["_file"]
    )
    position = (
        F.expr(f"_metadata.file_block_start * {10**_ROW_DIGITS}BD")
        + _row_index_in_partition()
    )
    positioned_df = raw_df.withColumns(
        {"_file": F.xxhash64(F.input_file_name()), "_place": position}
    )
    rank = F.coalesce(
        "_rank", F.raise_error("A feed file arrived while the export was being read.")
    )
    line_id = rank * F.expr(f"{10**_POSITION_DIGITS}BD") + F.col("_place")
    return (
        file_ranks.join(positioned_df, "left")
        .withColumn("line_id", line_id)
        .drop("_file", "_rank", "_place")
    )
