"""Fitted state used alongside the models for scoring: thresholds, category codes and group statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from jamcast.operators import group_statistics as stats
from jamcast.operators.features import CODE_FEATURES, FEATURES
from jamcast.operators.joins import skew_aware_join
from jamcast.operators.labelling import THRESHOLDS_FILE, History, Thresholds
from jamcast.operators.shaping import GROUP_KEY, stack_groupings
from jamcast.session import run_concurrently
from jamcast.storage.outputs import Version
from jamcast.storage.scratch import MeasuredFrame, checkpoint_with_metrics

GROUPS_TABLE = "groups"
FEATURES_FILE = "features.json"

# Defaults for keys not seen during training.
DEFAULT_MEDIAN_MINS = 60
DEFAULT_LOAD = 10
DEFAULT_CLASS_RATE = 1 / 3
DEFAULT_HIGH_RATE = 0.33
DEFAULT_CODE = 0

_GROUPINGS = stats.single_column_groupings(stats.CATEGORY_COLUMNS) | {
    "cause_priority": stats.MEDIAN_GROUPINGS["cause_priority"]
}
_MEDIAN_GROUPING_NAMES = {
    "event_cause": "cause",
    "corridor": "corridor",
    "cause_priority": "cause_priority",
}
CLASS_RATE_EXPRS = {
    "cause_cls0": "low_events / events",
    "cause_cls1": "medium_events / events",
    "cause_cls2": "high_events / events",
}
HIGH_RATE_EXPR = "high_events / events"


class _Lookup(NamedTuple):
    """Lookup spec for a fitted feature: its grouping, SQL value expression and SQL default for unseen keys."""

    grouping: str
    value: str
    unseen: str


_MEDIAN_EXPRS = ("log1p(median_mins)", f"log1p({DEFAULT_MEDIAN_MINS})")
_LOAD_EXPRS = ("log1p(events)", f"log1p({DEFAULT_LOAD})")
_HIGH_RATE_EXPRS = (HIGH_RATE_EXPR, f"{DEFAULT_HIGH_RATE}D")
_CODE_EXPRS = ("code", str(DEFAULT_CODE))
_LOOKUPS = {
    "log_cause_med": _Lookup("event_cause", *_MEDIAN_EXPRS),
    "log_corr_med": _Lookup("corridor", *_MEDIAN_EXPRS),
    "log_cp_med": _Lookup("cause_priority", *_MEDIAN_EXPRS),
    "log_zone_load": _Lookup("zone", *_LOAD_EXPRS),
    "log_corr_load": _Lookup("corridor", *_LOAD_EXPRS),
    "log_ps_load": _Lookup("police_station", *_LOAD_EXPRS),
    **{
        name: _Lookup("event_cause", rate_expr, f"{DEFAULT_CLASS_RATE}D")
        for name, rate_expr in CLASS_RATE_EXPRS.items()
    },
    "zone_high_rate": _Lookup("zone", *_HIGH_RATE_EXPRS),
    "ps_high_rate": _Lookup("police_station", *_HIGH_RATE_EXPRS),
    "corr_high_rate": _Lookup("corridor", *_HIGH_RATE_EXPRS),
    "gba_high_rate": _Lookup("gba_identifier", *_HIGH_RATE_EXPRS),
    **{
        name: _Lookup(name.removesuffix("_enc"), *_CODE_EXPRS) for name in CODE_FEATURES
    },
    "gba_enc": _Lookup("gba_identifier", *_CODE_EXPRS),
}
FITTED_FEATURES = tuple(_LOOKUPS)
FITTED_CODES = tuple(name for name in _LOOKUPS if name.endswith("_enc"))
FITTED_STATISTICS = tuple(name for name in _LOOKUPS if name not in FITTED_CODES)


@dataclass(frozen=True)
class FittedState:
    """The thresholds, and one row per group with its code, class counts and median duration.

    The groups table stays distributed. A grouping is broadcast only if its measured size is small enough.
    """

    thresholds: Thresholds
    groups: MeasuredFrame

    @classmethod
    def fit(cls, history: History, subset: DataFrame | None = None) -> Self:
        """Fit on a history that includes the category columns, or on a subset of its rows."""
        labelled = history.rows if subset is None else subset
        median_groupings = {name: _GROUPINGS[name] for name in _MEDIAN_GROUPING_NAMES}
        counts, medians = run_concurrently(
            lambda: stats.with_codes(stats.group_class_counts(labelled, _GROUPINGS)),
            lambda: checkpoint_with_metrics(
                stats.group_medians(labelled, median_groupings, max_rows=history.count)
            ),
        )
        return cls(
            history.thresholds,
            _materialise_groups(
                skew_aware_join(counts, medians, [*GROUP_KEY, "events"])
            ),
        )

    @classmethod
    def fit_codes(cls, incidents: DataFrame) -> Self:
        """Fit only the category codes, which require neither labels nor quantiles."""
        sizes = stats.group_sizes(
            incidents, stats.single_column_groupings(stats.CATEGORY_COLUMNS)
        )
        return cls(Thresholds(None, None), _materialise_groups(stats.with_codes(sizes)))

    @classmethod
    def load(cls, version: Version) -> Self:
        """Read a saved state; the training data isn't needed."""
        if tuple(version.read_json(FEATURES_FILE)) != FEATURES:
            raise ValueError(f"{version.root} was fitted for another list of features")
        thresholds = Thresholds.load(version.spark, version.require(THRESHOLDS_FILE))
        return cls(thresholds, _materialise_groups(version.read(GROUPS_TABLE)))

    def save(self, version: Version) -> None:
        """Write the thresholds, the feature order and the groups."""
        self.thresholds.save(version.spark, version.path(THRESHOLDS_FILE))
        version.write_json(FEATURES_FILE, FEATURES)
        version.write(GROUPS_TABLE, self.groups.frame)

    def attach(
        self, events: DataFrame, features: Sequence[str] = FITTED_FEATURES
    ) -> DataFrame:
        """Add fitted features to events, with one join per grouping and defaults for unseen keys."""
        lookups = {name: _LOOKUPS[name] for name in features}
        joined = events
        for grouping in dict.fromkeys(lookup.grouping for lookup in lookups.values()):
            join_keys = dict(zip(GROUP_KEY[1:], map(expr, _GROUPINGS[grouping])))
            value_exprs = [
                f"{lookup.value} AS {name}"
                for name, lookup in lookups.items()
                if lookup.grouping == grouping
            ]
            lookup_df = self.groups.frame.where(f"grouping = '{grouping}'").selectExpr(
                *join_keys, *value_exprs
            )
            table = MeasuredFrame(
                lookup_df, {"size_bytes": self.groups.figures[grouping]}
            )
            joined = skew_aware_join(
                joined.withColumns(join_keys), table, list(join_keys)
            )
        feature_exprs = [
            f"coalesce({name}, {lookup.unseen}) AS {name}"
            for name, lookup in lookups.items()
        ]
        return joined.selectExpr(
            *[f"`{name}`" for name in events.columns], *feature_exprs
        )

    def unseen_categories(self, events: DataFrame) -> DataFrame:
        """Return the category values of posted events not seen during training, with their frequencies."""
        category_counts = checkpoint_with_metrics(
            stack_groupings(
                events,
                stats.single_column_groupings(stats.CATEGORY_COLUMNS),
                "received_at",
            )
            .groupBy(*GROUP_KEY)
            .agg(
                count("*").alias("requests"),
                F.min("received_at").alias("first_received_at"),
            ),
            events=expr("coalesce(sum(if(grouping = 'event_cause', requests, 0)), 0)"),
        )
        return category_counts.frame.join(
            self.groups.frame, list(GROUP_KEY), "left_anti"
        ).selectExpr(
            "grouping AS column_name",
            "key1 AS value",
            "requests",
            f"try_divide(requests, {category_counts.figures['events']}) AS share",
            "first_received_at",
        )

    def entries(self) -> DataFrame:
        """Return the full state in long format: ``kind``, ``name``, ``key1``, ``key2`` and ``number``."""

        def select_entries(
            kind: str, name_expr: str, value_expr: str, groupings: Sequence[str]
        ) -> DataFrame:
            return self.groups.frame.where(col("grouping").isin(*groupings)).selectExpr(
                f"'{kind}' AS kind",
                f"{name_expr} AS name",
                "key1",
                "key2",
                f"double({value_expr}) AS number",
            )

        constants = [
            ("threshold", name, "", "", value)
            for name, value in vars(self.thresholds).items()
        ]
        constants += [
            ("feature", name, "", "", float(index))
            for index, name in enumerate(FEATURES)
        ]
        fitted_dfs = [
            select_entries("code", "grouping", "code", stats.CATEGORY_COLUMNS),
            select_entries("load", "grouping", "events", stats.LOAD_COLUMNS),
            select_entries(
                "high_rate", "grouping", HIGH_RATE_EXPR, stats.HIGH_RATE_COLUMNS
            ),
            *[
                select_entries("median", f"'{name}'", "median_mins", [grouping])
                for grouping, name in _MEDIAN_GROUPING_NAMES.items()
            ],
            *[
                select_entries("class_rate", f"'{name}'", rate_expr, ["event_cause"])
                for name, rate_expr in CLASS_RATE_EXPRS.items()
            ],
        ]
        spark = self.groups.frame.sparkSession
        schema = fitted_dfs[0].schema
        constants_df = spark.createDataFrame(
            pa.table(list(map(list, zip(*constants))), schema.names), schema
        )
        return reduce(DataFrame.union, fitted_dfs, constants_df)


def _materialise_groups(groups: DataFrame) -> MeasuredFrame:
    """Checkpoint the groups, recording each grouping's estimated size in bytes as a metric named after it."""
    row_bytes_expr = f"octet_length(key1 || key2) + {8 * len(groups.columns)}"
    return checkpoint_with_metrics(
        groups,
        **{
            grouping: expr(f"sum(if(grouping = '{grouping}', {row_bytes_expr}, 0))")
            for grouping in _GROUPINGS
        },
    )
