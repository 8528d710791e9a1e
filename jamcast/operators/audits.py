"""Data quality audits that report what cleaning, labelling and indexing would modify, drop or overwrite."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from jamcast.functions.rules import is_finished
from jamcast.functions.times import parse_timestamp
from jamcast.functions.values import normalise_category
from jamcast.operators.cleaning import CATEGORY_DEFAULTS, replace_nan_with_null
from jamcast.sources.schemas import INCIDENT_COLUMNS, TIME_COLUMNS

# Mutually exclusive conditions that explain why an incident is or isn't labelled.
LABEL_OUTCOMES = {
    "no_start": "start_datetime IS NULL",
    "no_end": "start_datetime IS NOT NULL AND actual_end IS NULL",
    "negative_duration": "duration_mins < 0",
    "zero_duration": "duration_mins = 0",
    "labelled": "duration_mins > 0",
}


def profile_data_quality(incidents: DataFrame) -> DataFrame:
    """Count the missing, unparsable, defaulted and normalised values per raw column in a single pass."""
    needs_normalising = normalise_category("event_cause") != col("event_cause")
    agg_exprs: list[Column] = [
        expr("count(1) AS total_rows"),
        count_if(needs_normalising).alias("rewritten"),
        *[expr(f"count({name}) AS {name}") for name in INCIDENT_COLUMNS],
        *[
            count(parse_timestamp(name)).alias(f"{name}_parsed")
            for name in TIME_COLUMNS
        ],
    ]

    def build_profile_sql(name: str) -> str:
        missing = f"total_rows - {name}"
        unparsable = f"{name} - {name}_parsed" if name in TIME_COLUMNS else "0L"
        defaulted = missing if name in CATEGORY_DEFAULTS else "0L"
        normalised = "rewritten" if name == "event_cause" else "0L"
        return (
            f"'{name}', total_rows, {missing}, {unparsable}, {defaulted}, {normalised}"
        )

    stack_args = ", ".join(map(build_profile_sql, INCIDENT_COLUMNS))
    output_columns = (
        "column_name, total_rows, missing, unparsable, defaulted, normalised"
    )
    totals = replace_nan_with_null(incidents).agg(*agg_exprs)
    return totals.selectExpr(
        f"stack({len(INCIDENT_COLUMNS)}, {stack_args}) AS ({output_columns})"
    )


def count_label_outcomes(cleaned_df: DataFrame) -> DataFrame:
    """Count total and finished incidents for each of the five label outcomes."""
    outcome_structs = ", ".join(
        f"struct('{outcome}' AS outcome, count_if({condition}) AS events,"
        f" count_if({condition} AND finished) AS finished_events)"
        for outcome, condition in LABEL_OUTCOMES.items()
    )
    return (
        cleaned_df.withColumn("finished", is_finished())
        .selectExpr(f"array({outcome_structs}) AS outcomes", "count(1) AS total")
        .selectExpr("inline(outcomes)", "total")
        .selectExpr("* EXCEPT (total)", "try_divide(events, total) AS share")
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the duplicate ids in the CSV exports, flagging those with conflicting records."""
    # Compare records by digest to avoid shuffling long text columns.
    # Adding zero normalises -0.0 to 0.0, so both hash to the same version.
    field_exprs = [
        f"{name} + 0 AS {name}" if dtype == "double" else name
        for name, dtype in records.dtypes
        if name in INCIDENT_COLUMNS
    ]
    version_sql = (
        f"unhex(sha2(to_json(struct({', '.join(field_exprs)})), 256)) AS version"
    )
    return (
        records.selectExpr("id", "export_id", version_sql)
        .groupBy("id")
        .agg(
            expr("count(1) AS records"),
            expr("count(DISTINCT version) AS versions"),
            expr("count(DISTINCT export_id) AS files"),
            expr("min(export_id) AS first_export_id"),
        )
        .where("records > 1")
        .withColumn("conflicting", expr("versions > 1"))
    )
