"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_column_refs(df: DataFrame) -> list[Column]:
    """Return a backtick-quoted reference to each column, so names containing dots resolve correctly."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def pack_extra_columns(documents: DataFrame) -> DataFrame:
    """Nest every column except ``text`` in an ``others`` struct, so new columns cannot overwrite them."""
    return documents.select(
        "text", F.struct(*get_column_refs(documents.drop("text"))).alias("others")
    )


def unpack_extra_columns(packed_df: DataFrame, like: DataFrame) -> DataFrame:
    """Reverse :func:`pack_extra_columns`, returning exactly the columns of ``like``."""
    return packed_df.select("text", "others.*").select(*get_column_refs(like))
