"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from jamcast.storage.scratch import MeasuredFrame

BROADCAST_BYTES = 64 << 20
TABLE_COPIES = 16
CALL_SALTS = 1024


def fits_broadcast(table: MeasuredFrame) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return table.size_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: MeasuredFrame) -> DataFrame:
    """Hint a broadcast join if the table is small, otherwise a sort-merge join. Assumes no hot keys."""
    return table.frame.hint("broadcast" if fits_broadcast(table) else "merge")


def skew_aware_join(
    rows: DataFrame, table: MeasuredFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table of known size, broadcasting it if small and salting the join otherwise.

    A large table is replicated once per salt and ``rows`` is salted by input partition id, which
    spreads a hot key across tasks. Adaptive query execution handles any remaining skew.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table.frame), list(join_keys), how)
    salted = rows.withColumn("_salt", spark_partition_id() % TABLE_COPIES)
    replicated = table.frame.withColumn(
        "_salt", expr(f"explode(sequence(0, {TABLE_COPIES - 1}))")
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join_keys(
    rows: DataFrame, key_table: MeasuredFrame, *join_keys: str
) -> DataFrame:
    """Keep the rows whose key is in ``key_table``, broadcasting it to avoid a shuffle if it is small."""
    return rows.join(
        broadcast_if_small(key_table.part(*join_keys)), list(join_keys), "left_semi"
    )


def salted_lookup_join(
    calls: DataFrame, id_column: str, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join calls to a lookup table of any size when many calls may share a join key.

    Calls are salted by a hash of their id, and each lookup row is replicated only for the salts that need it.
    """
    salted = calls.withColumn("_salt", pmod(xxhash64(id_column), lit(CALL_SALTS)))
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(table, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")
