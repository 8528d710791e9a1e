"""Helpers for deduplication, reshaping and query plan tuning that avoid repeated work."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from jamcast.operators.joins import fits_broadcast
from jamcast.storage.scratch import checkpoint_with_metrics

GROUP_KEY = ("grouping", "key1", "key2")


def collapse_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences as ``copies``, using map-side aggregation."""
    return rows.groupBy(*rows.columns).agg(expr("count(1) AS copies"))


def collapse_rare_copies(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide, materialized rows without shuffling those whose ``key`` is unique.

    Falls back to a full shuffle with ``collapse_copies`` if there are too many duplicate keys to
    broadcast.
    """
    hashed_df = rows.withColumn("_key", xxhash64(key))
    duplicate_keys = checkpoint_with_metrics(
        collapse_copies(hashed_df.select("_key")).where("copies > 1").drop("copies")
    )
    if not fits_broadcast(duplicate_keys):
        return collapse_copies(rows)
    unique_df, duplicates_df = (
        hashed_df.join(broadcast(duplicate_keys.frame), "_key", how).drop("_key")
        for how in ("anti", "semi")
    )
    return unique_df.selectExpr("*", "1L AS copies").union(
        collapse_copies(duplicates_df)
    )


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on these columns so that later filters reuse their computed values.

    Catalyst inlines a computed column's expression into every filter on it, which would parse the
    same text three times. It does not do this for generator output. The rows are unchanged.
    """
    columns_sql = ", ".join(columns)
    generated_df = rows.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )
    return generated_df.selectExpr(*[f"`{name}`" for name in rows.columns])


def split_codegen(rows: DataFrame) -> DataFrame:
    """Make whole-stage codegen emit a separate Java method for the downstream operators.

    The JVM does not JIT-compile methods over 8,000 bytes, so one very wide stage runs several times
    slower than its parts. Spark starts a new method for an operator that consumes every column. The
    rows are unchanged, but columns cannot be pruned across this point.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def stack_groupings(
    rows: DataFrame, groupings: Mapping[str, Sequence[str]], *passthrough_columns: str
) -> DataFrame:
    """Emit each row once per grouping, keyed by ``grouping``, ``key1`` and ``key2``.

    Each grouping maps a name to one or two string columns; an unused ``key2`` is ''. One aggregation
    over the result then computes all groupings in a single scan and shuffle.
    """
    stack_args = ", ".join(
        f"'{name}', {columns[0]}, {columns[1] if len(columns) > 1 else repr('')}"
        for name, columns in groupings.items()
    )
    return rows.selectExpr(
        f"stack({len(groupings)}, {stack_args}) AS ({', '.join(GROUP_KEY)})",
        *passthrough_columns,
    )
