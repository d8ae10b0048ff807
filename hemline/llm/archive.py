"""A content-addressed archive of WARC records. Payloads are deduplicated and keyed by their SHA-256 hash."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.warc import header_field
from hemline.operators.joins import LookupTable, salted_join
from hemline.runtime import staged
from hemline.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class ContentArchive:
    """Stores records with the :mod:`hemline.llm.warc` schema in two Parquet tables under ``folder``.

    ``heads`` holds each record's raw header bytes and payload address. ``payloads`` maps each address to
    its bytes. Every read verifies the hashes and fails if a payload is missing or corrupt.
    """

    spark: SparkSession
    folder: str

    def store(self, records_df: DataFrame) -> None:
        """Append records to the archive, writing only payloads that are not already stored.

        ``records_df`` is evaluated more than once, so it must be deterministic. Payloads are committed
        before headers, so an interrupted write can be retried. Null payloads are stored as empty bytes.
        Duplicate records are kept, extra columns are dropped, and empty input creates an empty archive.
        """
        hashed_df = records_df.select(
            "head", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        hashed_df = hashed_df.withColumn("address", F.sha2("payload", 256))
        HadoopFileSystem(self.spark).make_folder(f"{self.folder}/payloads")
        with staged(hashed_df.drop("payload")) as headers_df:
            existing_df = self.payloads().selectExpr("address", "true AS stored")
            refs_df = (
                headers_df.groupBy("address")
                .count()
                .join(existing_df, "address", "left")
            )
            joined_df = LookupTable(
                refs_df.filter("count > 1 OR stored"), ["address"]
            ).join(hashed_df.drop("head"), "left")
            # Only duplicate payloads are shuffled for deduplication, after each task has deduplicated its partition.
            new_df = joined_df.filter("count IS NULL").union(
                joined_df.filter("count > 1 AND stored IS NULL").distinct()
            )
            new_df.select("address", "payload").write.parquet(
                f"{self.folder}/payloads", "append", compression="zstd"
            )
            headers_df.write.parquet(
                f"{self.folder}/heads", "append", compression="zstd"
            )

    def heads(self) -> DataFrame:
        return self.spark.read.schema("head binary, address string").parquet(
            f"{self.folder}/heads"
        )

    def payloads(self) -> DataFrame:
        return self.spark.read.schema("address string, payload binary").parquet(
            f"{self.folder}/payloads"
        )

    def records(self) -> DataFrame:
        """Return the stored records, byte for byte."""
        return self._with_payloads(self.heads())

    def captures(self) -> DataFrame:
        """Like :meth:`records`, but resolve each revisit record to the payload of the record it references.

        A revisit whose original is in another archive keeps its own empty payload.
        """
        header, headers_df = F.col("head"), self.heads()
        refers_to = F.when(
            header_field(header, "WARC-Type") == "revisit",
            header_field(header, "WARC-Refers-To"),
        )
        refs_df = headers_df.withColumn("record_id", refers_to)
        ref_ids = LookupTable(
            refs_df.select("record_id").dropna().distinct(), ["record_id"]
        )
        originals = ref_ids.join(
            headers_df.select(
                header_field(header, "WARC-Record-ID").alias("record_id"), "address"
            )
        )
        originals = LookupTable(
            originals.groupBy("record_id").agg(F.min("address").alias("original")),
            ["record_id"],
        )
        resolved_df = originals.join(refs_df, "left").select(
            "head", F.coalesce("original", "address").alias("address")
        )
        return self._with_payloads(resolved_df)

    def _with_payloads(self, headers_df: DataFrame) -> DataFrame:
        verified_payload = F.when(
            F.sha2("payload", 256) == F.col("address"), F.col("payload")
        )
        verified_df = self.payloads().withColumn("payload", verified_payload)
        joined_df = salted_join(
            headers_df, verified_df, ["address"], "left", spread_by="head"
        )
        return joined_df.select(
            "head", F.coalesce("payload", _raise_corrupt_payload()).alias("payload")
        )


def _raise_corrupt_payload() -> Column:
    return F.raise_error(
        F.concat(F.lit("The archive has no intact payload at "), "address")
    )
