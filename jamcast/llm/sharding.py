"""Stratified sharding: equal-sized shards that each preserve the corpus's source distribution.

Rows are ranked within their source by a seeded hash. Rank ``r`` of ``n`` maps to the fraction
``(r + phase) / n``, which spreads every source evenly over [0, 1). Sorting by that fraction
interleaves the sources, so any contiguous range preserves their proportions.

Both sort keys are uniform, so they are range-bucketed by value, without sampling. Rows are numbered
within each bucket and offset by the row counts of the preceding buckets. This avoids sorting a whole
source in one task and keeps the numbering deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from jamcast.llm.documents import flatten_row
from jamcast.storage.scratch import checkpoint_with_metrics

SLICES_PER_PARTITION = 16
MAX_SLICES = 1 << 20


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot`` within that shard (consecutive from 0).

    Shard row counts differ by at most one. The result depends on the rows and the seed, not on
    partitioning. Null is treated as a separate stratum, and null ids and texts need no special
    handling. Rows with the same id and text each get their own slot. Existing ``shard`` and ``slot``
    columns are overwritten; all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    hashed_df = docs.select(
        struct("*").alias("row"),
        # Wrap the join key in a struct to make the join null-safe.
        struct(col(stratum_col).alias("name")).alias("stratum"),
        _uniform_hash(seed, "doc_id", "text").alias("draw"),
    ).withColumn("slice", floor(col("draw") * num_slices))

    def with_fraction(df: DataFrame) -> DataFrame:
        # Without a per-stratum phase offset, every small source would land in the middle shard.
        fraction = (col("rank") + _uniform_hash(seed, "stratum")) / col("stratum_rows")
        return df.withColumns(
            {"fraction": fraction, "stretch": floor(fraction * num_slices)}
        )

    stratum_window = Window.partitionBy("stratum")
    slice_counts = checkpoint_with_metrics(
        hashed_df.groupBy("stratum", "slice")
        .count()
        .withColumn(
            "first_rank",
            F.sum("count").over(stratum_window.orderBy("slice")) - col("count"),
        )
        .withColumn("stratum_rows", F.sum("count").over(stratum_window)),
        total=F.sum("count"),
    )
    # Generate the ranks from the counts to size the second set of buckets without rescanning the rows.
    ranks_df = slice_counts.frame.repartition(
        num_partitions, "stratum", "slice"
    ).withColumn("rank", expr("explode(sequence(first_rank, first_rank + count - 1))"))
    bucket_counts = with_fraction(ranks_df).groupBy("stretch").count()
    bucket_offsets = bucket_counts.selectExpr(
        "stretch", "sum(count) OVER (ORDER BY stretch) - count AS first_position"
    )

    slice_window = Window.partitionBy("stratum", "slice").orderBy("draw", "row.doc_id")
    ranked_df = hashed_df.join(
        slice_counts.frame.hint("shuffle_hash"), ["stratum", "slice"]
    ).withColumn("rank", col("first_rank") + row_number().over(slice_window) - 1)
    bucket_window = Window.partitionBy("stretch").orderBy("fraction", "stratum", "rank")
    positioned_df = (
        with_fraction(ranked_df)
        .join(broadcast(bucket_offsets), "stretch")
        .withColumn(
            "position", col("first_position") + row_number().over(bucket_window) - 1
        )
    )
    total_rows = slice_counts.figures["total"] or 1
    shard_sql = f"(position * {num_shards}) DIV {total_rows}"
    slot_sql = (
        f"position - ({shard_sql} * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    return flatten_row(
        positioned_df, shard=expr(f"int({shard_sql})"), slot=expr(slot_sql)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new ``shard=<n>`` Parquet partition per shard, with file name order matching slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _uniform_hash(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *columns), 11) / float(
        1 << 53
    )
