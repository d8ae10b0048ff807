"""Blockwise pair comparisons within groups of any size, limiting each task to two bounded blocks at a time."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def block_count(total_size: Column, block_size: int) -> Column:
    """Return the number of blocks needed for rows with a combined size of ``total_size``."""
    return F.ceil(F.coalesce(total_size, F.lit(0)) / block_size).cast("int")


def group_into_tiles(
    probes: DataFrame, targets: DataFrame, key_col: str, hash_col: str
) -> GroupedData:
    """Group rows so that each probe-target pair with the same ``key_col`` appears in exactly one tile.

    Both inputs must have the same columns, including positive per-key ``probe_blocks`` and
    ``target_blocks`` counts. Rows are assigned to blocks by hashing ``hash_col``. The added
    ``is_probe`` column distinguishes probes from targets within a tile.
    """

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64(hash_col), F.col(f"{side}_blocks")).cast("int")
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        assigned_df = df.withColumns(
            {"is_probe": F.lit(side == "probe"), f"{side}_block": block_id}
        )
        return assigned_df.withColumn(f"{other_side}_block", other_block_ids).drop(
            "probe_blocks", "target_blocks"
        )

    tiled_df = assign_tiles(probes, "probe", "target").unionByName(
        assign_tiles(targets, "target", "probe")
    )
    return tiled_df.groupBy(key_col, "probe_block", "target_block")
