"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all values of a group in one task. This module instead uses a histogram,
which supports map-side aggregation, to find the narrow value range (*bracket*) that contains each
requested rank. A bracket that still holds too many rows is refined with another histogram. Only the
rows inside the final brackets are shuffled and sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from jamcast.operators.joins import skew_aware_join
from jamcast.storage.scratch import MeasuredFrame, checkpoint_with_metrics, stage

MAX_BRACKET_ROWS = 200_000
BINS_PER_LOG_UNIT = 64
BINS_PER_BRACKET = 4096

# The sketch's relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 10_000

_BRACKET_COLUMNS = ("_slot", "_wanted", "_skip", "_rows", "_low", "_high", "events")


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    max_rows: int | None = None,
) -> DataFrame:
    """Return each group's row count as ``events``, plus one column per named quantile.

    Quantile q is at position q * (n - 1) of the sorted values, with linear interpolation.
    See ``order_statistics`` for ``max_rows``.
    """
    positions = [f"{q!r}D * (events - 1)" for q in quantiles.values()]
    ranks = [
        f"{round_fn}({position})"
        for position in positions
        for round_fn in ("floor", "ceil")
    ]
    quantile_exprs = []
    for index, (name, position) in enumerate(zip(quantiles, positions)):
        lower = f"picked[{2 * index}]"
        upper = f"picked[{2 * index + 1}]"
        quantile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({position} % 1) AS {name}"
        )
    return order_statistics(rows, keys, value, ranks, max_rows).selectExpr(
        *keys, "events", *quantile_exprs
    )


def approximate_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass, within the sketch's rank error."""
    sketch = percentile_approx(value, list(quantiles.values()), SKETCH_ACCURACY)
    quantile_exprs = [
        f"picked[{index}] AS {name}" for index, name in enumerate(quantiles)
    ]
    return (
        _filter_valid_values(rows, keys, value)
        .groupBy(*keys)
        .agg(count("*").alias("events"), sketch.alias("picked"))
        .where("events > 0")
        .selectExpr(*keys, "events", *quantile_exprs)
    )


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Return each group's row count as ``events`` and its values at the given ranks as ``picked``.

    Ranks are zero-based SQL expressions over ``events``. Rows with a null key or a null or
    non-finite value are dropped.

    The input is scanned several times, so the key and value columns are staged and counted first.
    If it is already materialized, pass ``max_rows``, an upper bound on group size, to skip this.
    """
    if max_rows is None:
        staged = stage(rows.select(*keys, value))
        rows, max_rows = staged.frame, staged.rows
    select_ranks = (
        _select_ranks_by_sorting
        if max_rows <= MAX_BRACKET_ROWS
        else _select_ranks_by_narrowing
    )
    return select_ranks(
        _filter_valid_values(rows, keys, value).selectExpr(*keys, f"{value} AS _value"),
        keys,
        ranks,
    )


def _select_ranks_by_sorting(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    rank_values_sql = ", ".join(f"in_order[int({rank})]" for rank in ranks)
    return (
        values.groupBy(*keys)
        .agg(
            expr("count(1) AS events"),
            expr("sort_array(collect_list(_value)) AS in_order"),
        )
        .where("events > 0")
        .selectExpr(*keys, "events", f"array({rank_values_sql}) AS picked")
    )


def _select_ranks_by_narrowing(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    log_bin_expr = f"floor(signum(_value) * log1p(abs(_value)) * {BINS_PER_LOG_UNIT})"
    values = values.withColumn("_slot", expr(log_bin_expr))
    brackets = _initial_brackets(values, keys, ranks)
    while (brackets.figures["fullest"] or 0) > MAX_BRACKET_ROWS:
        brackets = _refine_brackets(values, keys, brackets)

    resolved_df = brackets.frame.where("_low = _high").withColumns(
        {"_value": col("_low"), "_skip": lit(0)}
    )
    rank_value_exprs = [
        f"sort_array(collect_list(_value) FILTER (WHERE _wanted = {rank_index}))"
        f"[int(max(_skip) FILTER (WHERE _wanted = {rank_index}))]"
        for rank_index in range(len(ranks))
    ]
    return (
        _inside(values, keys, brackets, "_low < _high")
        .unionByName(resolved_df)
        .groupBy(*keys, "events")
        .agg(expr(f"array({', '.join(rank_value_exprs)}) AS picked"))
    )


def _filter_valid_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    conditions = [
        f"abs({value}) < double('inf')",
        *[f"{key} IS NOT NULL" for key in keys],
    ]
    return rows.where(" AND ".join(conditions))


def _initial_brackets(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> MeasuredFrame:
    """Bracket each rank using log-scale bins, whose count is bounded by the range of a double."""
    bin_window = Window.partitionBy(*keys).orderBy("_slot")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = _histogram(values, *keys, "_slot").withColumns(
        {
            "_through": F.sum("_rows").over(bin_window),
            "events": F.sum("_rows").over(group_window),
        }
    )
    candidates_df = histogram_df.selectExpr(
        "*", f"posexplode(array({', '.join(ranks)})) AS (_wanted, _skip)"
    )
    return _checkpoint_brackets(_find_rank_bins(candidates_df, keys))


def _refine_brackets(
    values: DataFrame, keys: Sequence[str], brackets: MeasuredFrame
) -> MeasuredFrame:
    """Split each oversized bracket into equal-width bins and keep the bin that contains its rank."""
    is_oversized = f"_low < _high AND _rows > {MAX_BRACKET_ROWS}"
    bin_index = expr(f"floor((_value - _low) / (_high - _low) * {BINS_PER_BRACKET})")
    binned_df = _inside(values, keys, brackets, is_oversized).withColumn(
        "_part", bin_index
    )
    bin_window = Window.partitionBy(*keys, "_wanted").orderBy("_part")
    histogram_df = _histogram(
        binned_df, *keys, "_slot", "_wanted", "_skip", "events", "_part"
    ).withColumn("_through", F.sum("_rows").over(bin_window))
    unchanged_df = brackets.frame.where(f"NOT ({is_oversized})")
    return _checkpoint_brackets(
        _find_rank_bins(histogram_df, keys).unionByName(unchanged_df)
    )


def _histogram(values: DataFrame, *bin_columns: str) -> DataFrame:
    agg_exprs = ("count(1) AS _rows", "min(_value) AS _low", "max(_value) AS _high")
    return values.groupBy(*bin_columns).agg(*map(expr, agg_exprs))


def _find_rank_bins(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bin that contains each rank, with ``_skip`` set to the rank's offset in that bin."""
    return (
        histogram_df.withColumn("_skip", expr("_skip - (_through - _rows)"))
        .where("_skip >= 0 AND _skip < _rows")
        .selectExpr(*keys, *_BRACKET_COLUMNS)
    )


def _checkpoint_brackets(brackets_df: DataFrame) -> MeasuredFrame:
    return checkpoint_with_metrics(
        brackets_df, fullest=expr("max(if(_low < _high, _rows, 0))")
    )


def _inside(
    values: DataFrame, keys: Sequence[str], brackets: MeasuredFrame, bracket_filter: str
) -> DataFrame:
    joined_df = skew_aware_join(
        values, brackets.part(where=bracket_filter), [*keys, "_slot"], "inner"
    )
    return joined_df.where("_value BETWEEN _low AND _high")
