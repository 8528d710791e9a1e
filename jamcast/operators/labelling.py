"""Label historical incidents with a congestion class based on duration and road closure."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from jamcast.functions.levels import HIGH, LEVEL_LABELS, LOW, MEDIUM, level_label
from jamcast.operators.quantiles import approximate_quantiles, exact_quantiles
from jamcast.operators.shaping import with_pushdown_barrier
from jamcast.storage import files
from jamcast.storage.scratch import stage

THRESHOLDS_FILE = "thresholds.json"

# The duration quantiles that separate Low from Medium and Medium from High.
CLASS_QUANTILES = {"p33": 0.33, "p66": 0.66}


@dataclass(frozen=True)
class Thresholds:
    """Inclusive upper bounds in minutes for Low and Medium durations; None if fitted on empty input."""

    p33: float | None
    p66: float | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a JSON file with the keys p33 and p66."""
        stored = files.read_json(spark, path)
        return cls(stored["p33"], stored["p66"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a JSON file with the keys p33 and p66."""
        files.write_json(spark, path, vars(self))

    def as_columns(self) -> dict[str, Column]:
        """Return both thresholds as literal columns."""
        return {name: lit(value).cast("double") for name, value in vars(self).items()}


# The service's existing thresholds in minutes, used for labelling without fitting.
DEFAULT_THRESHOLDS = Thresholds(p33=37.07996302066667, p66=110.58377283033333)


@dataclass(frozen=True)
class History:
    """Incidents with a positive duration and their ``target`` label, including duplicates."""

    rows: DataFrame
    count: int
    thresholds: Thresholds


def filter_positive_duration(cleaned: DataFrame) -> DataFrame:
    """Keep the cleaned incidents with a positive duration, as only those can be labelled."""
    return with_pushdown_barrier(cleaned, "duration_mins").where("duration_mins > 0")


def duration_quantiles(
    incidents: DataFrame, approximate: bool = False, max_rows: int | None = None
) -> DataFrame:
    """Return exactly one row of ``labelled_rows``, ``p33`` and ``p66``. Quantiles are null for empty input."""
    quantile_fn = (
        approximate_quantiles
        if approximate
        else partial(exact_quantiles, max_rows=max_rows)
    )
    return quantile_fn(incidents, [], "duration_mins", CLASS_QUANTILES).selectExpr(
        "coalesce(max(events), 0) AS labelled_rows",
        "max(p33) AS p33",
        "max(p66) AS p66",
    )


def with_target(cleaned: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the class label as ``target``: High for a road closure, otherwise based on duration.

    The label is null if the duration is missing or not positive, or if thresholds are needed but unset.
    """
    duration = col("duration_mins")
    level = (
        when(col("requires_road_closure"), HIGH)
        .when(duration <= thresholds.p33, LOW)
        .when(duration <= thresholds.p66, MEDIUM)
        .when(duration > thresholds.p66, HIGH)
    )
    return cleaned.withColumn("target", when(duration > 0, level))


def label_history(
    cleaned: DataFrame,
    columns: Sequence[str] = (),
    thresholds: Thresholds | None = None,
    approximate: bool = False,
) -> History:
    """Label the cleaned incidents, fitting the thresholds unless they are given.

    The incident register is read and parsed once. Only ``columns``, the duration and the closure flag
    are staged for subsequent passes.
    """
    retained_columns = dict.fromkeys(
        [*columns, "duration_mins", "requires_road_closure"]
    )
    staged = stage(filter_positive_duration(cleaned).selectExpr(*retained_columns))
    if thresholds is None:
        (quantile_row,) = duration_quantiles(
            staged.frame, approximate, staged.rows
        ).collect()
        thresholds = Thresholds(quantile_row.p33, quantile_row.p66)
    return History(with_target(staged.frame, thresholds), staged.rows, thresholds)


def class_counts() -> list[Column]:
    """Return the ``low_events``, ``medium_events`` and ``high_events`` count aggregates over ``target``."""
    return [
        expr(f"count_if(target = {level}) AS {label.lower()}_events")
        for level, label in enumerate(LEVEL_LABELS)
    ]


def class_balance(labelled: DataFrame) -> DataFrame:
    """Compute the event count, share and balanced class weight for each class present in the data."""
    global_window = Window.partitionBy()
    event_count = col("events")
    total = F.sum(event_count).over(global_window)
    return (
        labelled.groupBy("target")
        .agg(F.count("*").alias("events"))
        .select(
            "target",
            level_label("target").alias("congestion_label"),
            "events",
            (event_count / total).alias("share"),
            (total / (F.count("*").over(global_window) * event_count)).alias(
                "class_weight"
            ),
        )
    )
