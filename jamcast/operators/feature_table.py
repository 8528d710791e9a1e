"""Build the feature table for the models and the similarity index from cleaned incidents."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from jamcast.operators import features
from jamcast.operators.fitted_state import FittedState
from jamcast.operators.group_statistics import CATEGORY_COLUMNS
from jamcast.operators.labelling import History, label_history
from jamcast.operators.shaping import collapse_rare_copies, split_codegen
from jamcast.sources.schemas import INCIDENT_COLUMNS
from jamcast.storage.scratch import MeasuredFrame, checkpoint_with_metrics

# Columns that downstream features and reports still need after the record features are derived.
_RETAINED_COLUMNS = (
    "id",
    "status",
    "start_datetime",
    "requires_road_closure",
    *CATEGORY_COLUMNS,
    *features.COORDINATES,
    *features.RECORD_FEATURES,
)
_DROPPED_COLUMNS = [
    name for name in (*INCIDENT_COLUMNS, "actual_end") if name not in _RETAINED_COLUMNS
]


@dataclass(frozen=True)
class TrainingData:
    """Labelled incidents without the wide text columns, plus lazily derived datasets and state."""

    history: History

    @classmethod
    def from_cleaned(cls, cleaned: DataFrame) -> Self:
        """Label cleaned incidents. This is the only scan of the incident register."""
        return cls(
            label_history(features.with_record_features(cleaned), _RETAINED_COLUMNS)
        )

    @cached_property
    def state(self) -> FittedState:
        """The state fitted on all labelled rows, including duplicates."""
        return FittedState.fit(self.history)

    @cached_property
    def distinct(self) -> MeasuredFrame:
        """The labelled rows, deduplicated by id."""
        return checkpoint_with_metrics(
            collapse_rare_copies(self.history.rows, "id").drop("copies")
        )

    def fit_state(self, subset: DataFrame) -> FittedState:
        """Fit a state on a subset of the rows, such as the training split."""
        return FittedState.fit(self.history, subset)

    def featured(
        self, subset: DataFrame, state: FittedState | None = None
    ) -> DataFrame:
        """Add the rest of the 63 features to a subset. ``state`` defaults to the one fitted on all rows."""
        return _with_remaining_features(subset, state or self.state)


def with_features(events: DataFrame, state: FittedState) -> DataFrame:
    """Add all 63 features to cleaned incidents or posted events and drop their optional fields."""
    return _with_remaining_features(
        split_codegen(features.with_record_features(events).drop(*_DROPPED_COLUMNS)),
        state,
    )


def _with_remaining_features(df: DataFrame, state: FittedState) -> DataFrame:
    return features.with_context_features(split_codegen(state.attach(df)))
