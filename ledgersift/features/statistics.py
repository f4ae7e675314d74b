"""Summary statistics of the model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.features.table import feature_vector, available_features
from ledgersift.functions.columns import named


def aggregate_by_feature(features: DataFrame, **agg_exprs: str) -> DataFrame:
    """Aggregate ``value`` per ``feature``, unpivoting to use a single scan and keep the generated code small."""
    feature_names = available_features(features)
    unpivoted = features.selectExpr(
        f"posexplode({feature_vector(feature_names)}) AS (position, value)"
    )
    # Add one null row per feature so that every feature appears in the result even if the input is empty.
    null_rows = features.sparkSession.range(
        len(feature_names), numPartitions=1
    ).selectExpr("INT(id)", "DOUBLE(NULL)")
    aggregated = unpivoted.union(null_rows).groupBy("position").agg(*named(**agg_exprs))
    return aggregated.select(
        F.lit(feature_names)[F.col("position")].alias("feature"), *agg_exprs
    )


def describe_features(features: DataFrame) -> DataFrame:
    """Return each feature's non-null count, mean, sample standard deviation, min and max, to three decimal places."""
    agg_functions = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    rounded_exprs = {
        name: f"bround({function}(value), 3) + 0D"
        for name, function in agg_functions.items()
    }
    return aggregate_by_feature(features, value_count="count(value)", **rounded_exprs)
