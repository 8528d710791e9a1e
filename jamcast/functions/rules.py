"""Traffic police business rules for severity, peak hours, staffing and alerts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    floor,
    greatest,
    isnull,
    least,
    weekday,
    when,
)

from jamcast.functions.values import lookup, lookup_by_index

# Severity (1 to 5) by cause; unlisted causes fall back to DEFAULT_SEVERITY.
CAUSE_SEVERITY = {
    "public_event": 5,
    "procession": 5,
    "vip_movement": 5,
    "protest": 4,
    "construction": 4,
    "accident": 4,
    "water_logging": 3,
    "tree_fall": 3,
    "road_conditions": 3,
    "pot_holes": 3,
    "congestion": 3,
    "debris": 3,
    "test_demo": 1,
}
DEFAULT_SEVERITY = 2

# Causes that tend to block a road for a long time.
HIGH_IMPACT_CAUSES = (
    "construction",
    "water_logging",
    "road_conditions",
    "pot_holes",
    "tree_fall",
    "public_event",
    "procession",
    "vip_movement",
    "protest",
)

FINISHED_STATUSES = ("closed", "resolved")

# Inclusive (start, end) hours of each period. SATURDAY is a weekday index with Monday = 0.
MORNING_PEAK = (7, 10)
EVENING_PEAK = (17, 21)
NIGHT = (22, 5)
SATURDAY = 5

# (min, max) officer count and barricade count, indexed by congestion level.
PERSONNEL_BANDS = ((2, 5), (6, 12), (14, 28))
BARRICADES = (0, 2, 4)
# Staffing stays at the band minimum up to this severity, and scales proportionally above it.
ORDINARY_SEVERITY = 3

# Messages shown to dispatchers.
CLOSURE_ALERT = "⚠️ Full road closure required"
PLANNED_ALERT = "📅 Planned — pre-deploy 2 hrs early"
PEAK_ALERT = "🕐 Peak hour — expect 2× congestion"
WEEKEND_ALERT = "📆 Weekend — higher civilian traffic"
DEFAULT_ROUTE = "Use alternate routes"


def severity(cause: Column | str) -> Column:
    """Look up the severity of a cause by exact match in ``CAUSE_SEVERITY``."""
    return lookup(CAUSE_SEVERITY, cause, DEFAULT_SEVERITY)


def is_finished() -> Column:
    """Return whether an incident's ``status`` is closed or resolved; never null."""
    return expr(f"(status IN {FINISHED_STATUSES}) IS TRUE")


def is_open() -> Column:
    """Return whether a cleaned incident has neither an end time nor a finished status; never null."""
    # Check the status first, so filters short-circuit and skip parsing end times of finished incidents.
    return ~is_finished() & isnull("actual_end")


def personnel(level: Column | str, cause_severity: Column) -> Column:
    """Return the number of officers to deploy, scaled by severity and clamped to the level's band."""
    min_officers, max_officers = (
        lookup_by_index(bounds, level) for bounds in zip(*PERSONNEL_BANDS)
    )
    scaled_officers = floor(min_officers * cause_severity / ORDINARY_SEVERITY)
    return least(greatest(scaled_officers, min_officers), max_officers).cast("int")


def barricades(level: Column | str) -> Column:
    """Return the number of barricades to deploy for a congestion level."""
    return lookup_by_index(BARRICADES, level)


def alerts(closure_col: str, event_type_col: str, local_start_col: str) -> Column:
    """Return the alerts that apply to an event. Time-based alerts use the local start time, if known."""
    hour = F.hour(local_start_col)
    return array_compact(
        array(
            when(col(closure_col), CLOSURE_ALERT),
            when(col(event_type_col) == "planned", PLANNED_ALERT),
            when(hour.between(*MORNING_PEAK) | hour.between(*EVENING_PEAK), PEAK_ALERT),
            when(weekday(local_start_col) >= SATURDAY, WEEKEND_ALERT),
        )
    )
