"""The three congestion levels, and the weighted soft voting used to predict them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get

from jamcast.functions.values import lookup_by_index

LEVELS = LOW, MEDIUM, HIGH = (0, 1, 2)
LEVEL_LABELS = ("Low", "Medium", "High")
LEVEL_PROBABILITIES = ("p_low", "p_medium", "p_high")

# Probability array columns of the three ensemble members, and each member's voting weight.
MEMBER_PROBABILITIES = ("proba_a", "proba_b", "proba_c")
VOTE_WEIGHTS = (0.3, 0.4, 0.3)

TIE_TOLERANCE = 1e-12


def level_label(level: Column | str) -> Column:
    """Map level 0, 1 or 2 to 'Low', 'Medium' or 'High'."""
    return lookup_by_index(LEVEL_LABELS, level)


def is_probability_array(column: str) -> Column:
    """Check that an array has one value in [0, 1] per level, with no nulls or NaNs."""
    in_range = " AND ".join(
        f"get({column}, {level}) BETWEEN 0 AND 1" for level in LEVELS
    )
    return expr(f"(array_size({column}) = {len(LEVELS)} AND {in_range}) IS TRUE")


def weighted_vote(
    weights: Sequence[float | Column] = VOTE_WEIGHTS,
) -> dict[str, Column]:
    """Compute ``p_low``, ``p_medium`` and ``p_high`` as weighted sums of the members' probabilities."""

    def weighted_sum(level: int) -> Column:
        a, b, c = (
            get(member, level) * w for member, w in zip(MEMBER_PROBABILITIES, weights)
        )
        # Add the equally weighted members first, so swapping them can't change floating-point rounding.
        return a + c + b

    return {
        name: weighted_sum(level) for level, name in zip(LEVELS, LEVEL_PROBABILITIES)
    }


def most_likely_level() -> Column:
    """Return the argmax of ``p_low``, ``p_medium`` and ``p_high``; ties resolve to the lowest level."""
    tie_threshold = f"greatest(p_low, p_medium, p_high) - {TIE_TOLERANCE}"
    return expr(
        f"CASE WHEN p_low >= {tie_threshold} THEN {LOW} WHEN p_medium >= {tie_threshold} THEN {MEDIUM} ELSE {HIGH} END"
    )
