"""Feature drift between the training data and posted events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from jamcast.operators.features import FEATURES, feature_array
from jamcast.operators.ranking import with_running_sums
from jamcast.operators.shaping import split_codegen
from jamcast.storage.scratch import checkpoint_with_metrics

# Values are rounded to this many decimal places before comparison.
DECIMALS = 9


def feature_drift(training: DataFrame, posted: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between two tables for each of the 63 features.

    ``below_range`` and ``above_range`` count the posted events outside the training range. All three
    metrics are null if either table is empty.
    """

    def unpivot_features(features_df: DataFrame, is_posted: int) -> DataFrame:
        vectors = split_codegen(features_df).select(feature_array().alias("inputs"))
        return vectors.selectExpr(
            "posexplode(inputs) AS (position, value)", f"{is_posted} AS is_posted"
        )

    # Rounding is expensive, so pre-aggregate by exact value first.
    counts = checkpoint_with_metrics(
        unpivot_features(training, 0)
        .union(unpivot_features(posted, 1))
        .groupBy("position", "value")
        .agg(expr("sum(1 - is_posted) AS trained"), expr("sum(is_posted) AS posted"))
        .groupBy("position", F.round("value", DECIMALS).alias("value"))
        .agg(F.sum("trained").alias("trained"), F.sum("posted").alias("posted")),
        **{
            column: expr(f"coalesce(sum(if(position = 0, {column}, 0)), 0)")
            for column in ("trained", "posted")
        },
    )
    training_count = counts.figures["trained"]
    request_count = counts.figures["posted"]
    drift_metrics = (
        with_running_sums(
            counts,
            {"trained_so_far": "trained", "posted_so_far": "posted"},
            ["value"],
            ["position"],
        )
        .groupBy("position")
        .agg(
            expr(
                f"max(abs(try_divide(trained_so_far, {training_count}) - try_divide(posted_so_far, {request_count})))"
            ),
            expr("sum(if(trained_so_far = 0, posted, 0))"),
            expr(f"sum(if(trained_so_far - trained = {training_count}, posted, 0))"),
        )
        .toDF("position", "ks_distance", "below_range", "above_range")
        .where(lit(bool(training_count and request_count)))
    )
    feature_names = training.sparkSession.sql(
        f"SELECT posexplode(array{FEATURES}) AS (position, feature), {training_count}L AS training_rows,"
        f" {request_count}L AS request_rows"
    )
    return feature_names.join(drift_metrics, "position", "left").drop("position")
