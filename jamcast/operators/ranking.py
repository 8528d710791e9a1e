"""Consecutive row numbers and running sums, without sorting an unbounded group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from jamcast.operators.joins import skew_aware_join
from jamcast.storage.scratch import MeasuredFrame, checkpoint_with_metrics

MAX_SINGLE_TASK_BYTES = 8 << 20


def with_row_number(
    table: MeasuredFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, partitioned by ``within``.

    Small tables use a plain window. Larger tables are range-partitioned and sorted within each
    partition, and each partition's row numbers are offset by the number of preceding rows.
    """
    if table.size_bytes <= MAX_SINGLE_TASK_BYTES:
        window = Window.partitionBy(*within).orderBy(*order_by)
        return table.frame.withColumn(
            output_column, row_number().over(window).cast("long")
        )

    # Range boundaries are sampled, so checkpoint to keep them stable for the steps below.
    partitioned_df = checkpoint_with_metrics(
        table.frame.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).frame
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - col("_rows")
    offsets = checkpoint_with_metrics(
        partitioned_df.groupBy(*within, "_range")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *within, "_range", (preceding_count - col("_first") + 1).alias("_shift")
        )
    )
    joined_df = skew_aware_join(partitioned_df, offsets, [*within, "_range"], "inner")
    return joined_df.select(
        *table.frame.columns, expr("_serial + _shift").alias(output_column)
    )


def with_running_sums(
    table: MeasuredFrame,
    sums: Mapping[str, str],
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add running sums partitioned by ``within``; ``sums`` maps output names to input columns.

    As in ``with_row_number``, large tables are summed per range partition and then offset by the
    totals of the preceding partitions.
    """

    def build_running_sums(
        *partition_columns: str, by: Sequence[str]
    ) -> dict[str, Column]:
        return {
            name: F.sum(column).over(
                Window.partitionBy(*partition_columns).orderBy(*by)
            )
            for name, column in sums.items()
        }

    if table.size_bytes <= MAX_SINGLE_TASK_BYTES:
        return table.frame.withColumns(build_running_sums(*within, by=order_by))

    partitioned_df = checkpoint_with_metrics(
        table.frame.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).frame
    totals_df = partitioned_df.groupBy(*within, "_range").agg(
        *[F.sum(column).alias(column) for column in sums.values()]
    )
    offsets = [
        (total - col(sums[name])).alias(name)
        for name, total in build_running_sums(*within, by=["_range"]).items()
    ]
    joined_df = skew_aware_join(
        partitioned_df,
        checkpoint_with_metrics(totals_df.select(*within, "_range", *offsets)),
        [*within, "_range"],
        "inner",
    )
    return joined_df.withColumns(
        {
            name: col(name) + local_sum
            for name, local_sum in build_running_sums(
                *within, "_range", by=order_by
            ).items()
        }
    ).drop("_range")


def with_sort_order(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``sort_order``, each row's display position in a report."""
    numbered_df = with_row_number(
        checkpoint_with_metrics(df), "sort_order", order_by, within
    )
    return numbered_df.withColumn("sort_order", expr("int(sort_order)"))
