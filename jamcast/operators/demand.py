"""Historical resource demand per police station under the staffing rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from jamcast.functions import rules
from jamcast.operators.ranking import with_running_sums
from jamcast.storage.scratch import checkpoint_with_metrics

_DEMAND_COLUMNS = ("events", "personnel", "barricades")


def peak_demand(labelled: DataFrame) -> DataFrame:
    """Compute each station's peak concurrent incidents, personnel and barricades, and total staff hours.

    Expects one row per incident, active over the half-open interval [start, end). ``peak_at`` is the
    earliest time of peak personnel demand. Uses a sweep line over start and end times, whose running
    sums ``with_running_sums`` distributes across the cluster even if one station dominates the data.
    """
    personnel = rules.personnel("target", rules.severity("event_cause"))
    demand_columns = {
        "events": lit(1),
        "personnel": personnel,
        "barricades": rules.barricades("target"),
    }
    deltas = (
        labelled.withColumns(demand_columns)
        .selectExpr(
            "*", "stack(2, start_datetime, 1, actual_end, -1) AS (instant, sign)"
        )
        .groupBy("police_station", "instant")
        .agg(
            *[expr(f"sum(sign * {column}) AS {column}") for column in _DEMAND_COLUMNS],
            expr("count_if(sign = 1) AS started"),
            expr("sum(if(sign = 1, personnel * duration_mins / 60, 0)) AS hours"),
        )
    )
    active = with_running_sums(
        checkpoint_with_metrics(deltas),
        {f"active_{column}": column for column in _DEMAND_COLUMNS},
        ["instant"],
        ["police_station"],
    )
    return active.groupBy("police_station").agg(
        F.sum("started").alias("events"),
        *[
            F.max(f"active_{column}").alias(f"peak_{column}")
            for column in _DEMAND_COLUMNS
        ],
        expr("min_by(instant, (-active_personnel, instant)) AS peak_at"),
        F.sum("hours").alias("personnel_hours"),
    )
