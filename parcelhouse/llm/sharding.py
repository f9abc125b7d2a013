"""Sharding by proportional stratified interleaving: each shard, and each range within it, preserves the corpus mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from parcelhouse.llm.offsets import seeded_fraction, with_offsets
from parcelhouse.llm.runtime import unpack_row, pack_row
from parcelhouse.llm.ties import with_tiebreak


def assign_shards(
    df: DataFrame,
    shards: int,
    stratum: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    The rows of each ``stratum`` are ranked by a seeded hash of their ``key``. Rank r of n maps to the fraction
    (r + phase) / n, and all rows are sorted by that fraction and split into equal ranges. A seeded phase per stratum
    prevents small strata from clustering in the middle. Both rankings are computed in slices, so a skewed stratum
    is distributed across all tasks. The result depends on the seed, not on the input partitioning.

    Null is treated as a separate stratum. Rows with duplicate or null keys, including duplicate rows, are retained and
    shuffled normally. Existing ``shard`` and ``slot`` columns are replaced, and all others pass through unchanged
    regardless of size. With fewer rows than shards, some shards are empty. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(
        pack_row(),
        struct(col(stratum).alias("name")).alias("stratum"),
        col(key).alias("key"),
    )
    randomized = with_tiebreak(keyed, "key").withColumn(
        "draw", seeded_fraction(seed, "key", "tiebreak")
    )
    ranked = with_offsets(
        randomized, ["draw", "key", "tiebreak"], lit(1), group=["stratum"]
    )
    fraction = (col("offset") + seeded_fraction(seed, "stratum")) / col("total")
    interleaved = with_offsets(
        ranked.select("row", "stratum", fraction.alias("at")), ["at", "stratum"], lit(1)
    )
    sharded = interleaved.withColumn("shard", expr(f"int(offset * {shards} div total)"))
    slot = expr(f"offset - (shard * total + {shards - 1}) div {shards}")
    return unpack_row(sharded, "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output to a new folder as Parquet, partitioned by ``shard`` with files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
