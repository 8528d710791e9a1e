"""Historical incident statistics by cause, location and corporation.

All groupings are computed together, one row per ``grouping``, ``key1`` and ``key2``. Counts use map-side
aggregation, so a hot key, such as a cause with a third of all incidents, costs no more than a rare one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from jamcast.operators.labelling import class_counts
from jamcast.operators.quantiles import approximate_quantiles, exact_quantiles
from jamcast.operators.ranking import with_row_number
from jamcast.operators.shaping import GROUP_KEY, stack_groupings
from jamcast.storage.scratch import checkpoint_with_metrics

type Groupings = Mapping[str, Sequence[str]]

CATEGORY_COLUMNS = (
    "event_cause",
    "corridor",
    "zone",
    "police_station",
    "event_type",
    "priority",
    "veh_type",
    "junction",
    "gba_identifier",
)
LOAD_COLUMNS = ("zone", "corridor", "police_station")
HIGH_RATE_COLUMNS = (*LOAD_COLUMNS, "gba_identifier")
MEDIAN_GROUPINGS = {
    "cause": ("event_cause",),
    "corridor": ("corridor",),
    "cause_priority": ("event_cause", "priority"),
}

# Fill value used to count and encode categories that are still null after cleaning.
UNKNOWN_CATEGORY = "unknown"

_MEDIAN_QUANTILE = {"median_mins": 0.5}


def single_column_groupings(columns: Sequence[str]) -> Groupings:
    """Build one grouping per category column, keyed by column name."""
    return {name: (f"coalesce({name}, '{UNKNOWN_CATEGORY}')",) for name in columns}


def group_sizes(df: DataFrame, groupings: Groupings) -> DataFrame:
    """Count the rows in each group as ``events``."""
    return (
        stack_groupings(df, groupings)
        .groupBy(*GROUP_KEY)
        .agg(count("*").alias("events"))
    )


def group_class_counts(labelled: DataFrame, groupings: Groupings) -> DataFrame:
    """Count the ``events`` in each group, in total and per class (Low, Medium and High)."""
    stacked = stack_groupings(labelled, groupings, "target")
    return stacked.groupBy(*GROUP_KEY).agg(count("*").alias("events"), *class_counts())


def group_medians(
    incidents: DataFrame, groupings: Groupings, max_rows: int | None = None
) -> DataFrame:
    """Compute each group's row count (``events``) and exact median duration (``median_mins``)."""
    stacked = stack_groupings(incidents, groupings, "duration_mins")
    return exact_quantiles(
        stacked, GROUP_KEY, "duration_mins", _MEDIAN_QUANTILE, max_rows
    )


def approx_group_medians(incidents: DataFrame, groupings: Groupings) -> DataFrame:
    """Approximate ``group_medians`` in a single pass, accurate to within the sketch's rank error."""
    stacked = stack_groupings(incidents, groupings, "duration_mins")
    return approximate_quantiles(stacked, GROUP_KEY, "duration_mins", _MEDIAN_QUANTILE)


def with_codes(groups: DataFrame) -> DataFrame:
    """Add ``code``, the group's zero-based index within its grouping, with keys in code-point order."""
    numbered = with_row_number(
        checkpoint_with_metrics(groups), "code", ["key1", "key2"], within=["grouping"]
    )
    return numbered.withColumn("code", expr("int(code - 1)"))
