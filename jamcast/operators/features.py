"""The ordered list of 63 model features, and the transforms for the 41 stateless ones.

The other 22 are looked up in the fitted state (``jamcast.operators.fitted_state``).
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, month, weekday

from jamcast.functions import rules
from jamcast.functions.times import utc_date, utc_hour
from jamcast.operators.cleaning import CATEGORY_DEFAULTS

# Model features by group, in feature vector order.
TIME_FEATURES = (
    "hour",
    "dow",
    "month",
    "is_weekend",
    "is_night",
    "is_morning_peak",
    "is_evening_peak",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
)
DOMAIN_FEATURES = (
    "severity",
    "road_cl",
    "is_planned",
    "is_major_corridor",
    "priority_h",
    "has_end_dt",
    "has_police",
    "has_citizen",
    "is_high_impact",
)
DETAIL_FEATURES = (
    "is_authenticated",
    "has_kgid",
    "has_cargo",
    "has_end_addr",
    "has_junction",
    "has_endpoint",
    "desc_len_log",
    "has_veh_no",
    "is_client2",
)
CORPORATION_FEATURES = ("gba_enc", "gba_high_rate")
INTERACTIONS = {
    "sev_x_road": "severity * road_cl",
    "sev_x_peak": "severity * is_peak",
    "corr_x_sev": "severity * is_major_corridor",
    "pri_x_sev": "severity * priority_h",
    "wknd_x_sev": "severity * is_weekend",
    "road_x_peak": "road_cl * is_peak",
    "auth_x_sev": "severity * is_authenticated",
    "endpoint_x_sev": "severity * has_endpoint",
}
STATISTIC_FEATURES = (
    "log_cause_med",
    "log_corr_med",
    "log_cp_med",
    "log_zone_load",
    "log_corr_load",
    "log_ps_load",
)
RATE_FEATURES = (
    "cause_cls0",
    "cause_cls1",
    "cause_cls2",
    "zone_high_rate",
    "ps_high_rate",
    "corr_high_rate",
)
COORDINATES = ("latitude", "longitude")
CODE_FEATURES = (
    "event_cause_enc",
    "corridor_enc",
    "zone_enc",
    "police_station_enc",
    "event_type_enc",
    "priority_enc",
    "veh_type_enc",
    "junction_enc",
)
FEATURE_GROUPS = {
    "time": TIME_FEATURES,
    "domain": DOMAIN_FEATURES,
    "detail": DETAIL_FEATURES + CORPORATION_FEATURES,
    "interaction": tuple(INTERACTIONS),
    "statistics": STATISTIC_FEATURES,
    "rates": RATE_FEATURES,
    "coordinates": COORDINATES,
    "codes": CODE_FEATURES,
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)

CYCLE_LENGTHS = {"hour": 24, "dow": 7, "month": 12}

# Description length carries no additional signal beyond this many characters.
DESCRIPTION_LENGTH_CAP = 500

_RECORD_FLAGS = {
    "has_end_dt": "end_datetime IS NOT NULL",
    "has_police": "assigned_to_police_id IS NOT NULL",
    "has_citizen": "citizen_accident_id IS NOT NULL",
    "is_authenticated": "authenticated = 'yes'",
    "has_kgid": "kgid IS NOT NULL",
    "has_cargo": "cargo_material IS NOT NULL",
    "has_end_addr": "end_address IS NOT NULL",
    "has_endpoint": "endlatitude IS NOT NULL",
    "has_veh_no": "veh_no IS NOT NULL",
    "is_client2": "client_id = 2",
}
RECORD_FEATURES = (*_RECORD_FLAGS, "desc_len_log")

_CONTEXT_FLAGS = {
    "is_weekend": f"dow >= {rules.SATURDAY}",
    "is_night": "hour >= {} OR hour <= {}".format(*rules.NIGHT),
    "is_morning_peak": "hour BETWEEN {} AND {}".format(*rules.MORNING_PEAK),
    "is_evening_peak": "hour BETWEEN {} AND {}".format(*rules.EVENING_PEAK),
    "road_cl": "requires_road_closure",
    "is_planned": "event_type = 'planned'",
    "is_major_corridor": f"corridor <> '{CATEGORY_DEFAULTS['corridor']}'",
    "priority_h": "priority = 'High'",
    "is_high_impact": f"event_cause IN {rules.HIGH_IMPACT_CAUSES}",
    "has_junction": f"junction <> '{CATEGORY_DEFAULTS['junction']}'",
}


def with_stateless_features(events: DataFrame) -> DataFrame:
    """Add every feature that needs no fitted state to cleaned incidents or posted events."""
    return with_context_features(with_record_features(events))


def with_record_features(events: DataFrame) -> DataFrame:
    """Add the record completeness features.

    No other features depend on the wide text columns, so those can be dropped afterwards.
    """
    length_expr = (
        f"least(coalesce(char_length(description), 0), {DESCRIPTION_LENGTH_CAP})"
    )
    return events.withColumns(
        _flag_columns(_RECORD_FLAGS) | {"desc_len_log": expr(f"log1p({length_expr})")}
    )


def with_context_features(events: DataFrame) -> DataFrame:
    """Add the time, location, cause and interaction features. Date parts are in UTC."""
    start_date = utc_date("start_datetime")
    base_features = {
        "hour": utc_hour("start_datetime"),
        "dow": weekday(start_date),
        "month": month(start_date),
        "severity": rules.severity("event_cause"),
    }
    cyclical_features = {
        f"{date_part}_{trig_fn.__name__}": _cyclical_encoding(
            trig_fn, date_part, period
        )
        for date_part, period in CYCLE_LENGTHS.items()
        for trig_fn in (math.sin, math.cos)
    }
    return (
        events.withColumns(base_features)
        .withColumns(_flag_columns(_CONTEXT_FLAGS) | cyclical_features)
        .withColumn("is_peak", expr("is_morning_peak + is_evening_peak"))
        .withColumns(
            {name: expr(product_expr) for name, product_expr in INTERACTIONS.items()}
        )
        .drop("is_peak")
    )


def model_input(name: str) -> str:
    """Return SQL for a feature as a double, with missing or non-finite values replaced by 0."""
    if name in COORDINATES:
        return f"if(abs({name}) < double('inf'), {name}, 0D)"
    return f"coalesce(double({name}), 0D)"


def select_model_inputs(features_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` followed by the 63 model inputs."""
    return features_df.selectExpr(
        *passthrough_columns, *[f"{model_input(name)} AS {name}" for name in FEATURES]
    )


def feature_array() -> Column:
    """Return the 63 model inputs as an array column."""
    return expr(f"array({', '.join(map(model_input, FEATURES))})")


def _flag_columns(conditions: dict[str, str]) -> dict[str, Column]:
    return {
        name: expr(f"if({condition}, 1, 0)") for name, condition in conditions.items()
    }


def _cyclical_encoding(
    trig_fn: Callable[[float], float], date_part: str, period: int
) -> Column:
    """Look up the precomputed sine or cosine of a date part, with floating-point noise near zero removed."""
    values = [trig_fn(math.tau * step / period) for step in range(period + 1)]
    literals = ", ".join(
        f"{value if abs(value) > 1e-12 else 0.0!r}D" for value in values
    )
    return expr(f"get(array({literals}), {date_part})")
