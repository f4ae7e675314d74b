"""Feature distribution drift between the training data and a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.features.table import feature_vector, available_features
from ledgersift.functions.columns import derive, named
from ledgersift.operators.slices import slice_by
from ledgersift.sources.scratch import materialise
from ledgersift.sources.tables import create_small_dataframe

DECIMALS = 6
BINS = 10
MIN_BIN_PROPORTION = 0.0001


def bround_sql(expr: str) -> str:
    """Return SQL that rounds half-even to ``DECIMALS`` places, using slow ``bround`` only near ties or for huge values."""
    scaled = f"({expr} * 1e{DECIMALS}D)"
    can_use_rint = f"abs({scaled}) < 1e13D AND abs({scaled} - rint({scaled})) < 0.49D"
    return f"IF({can_use_rint}, rint({scaled}) / 1e{DECIMALS}D + 0D, bround({expr}, {DECIMALS}))"


def compute_feature_drift(training: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance and population stability index (PSI).

    PSI is binned by training deciles. Both metrics use cumulative counts of the distinct values, computed per slice,
    and are null if either dataset is empty.
    """
    feature_names = available_features(training)
    explode_expr = f"posexplode({feature_vector(feature_names)}) AS (position, value)"
    unpivoted = training.selectExpr(explode_expr, "1 AS old").union(
        batch.selectExpr(explode_expr, "0 AS old")
    )
    by_value = unpivoted.groupBy("position", *named(level=bround_sql("value")))
    value_counts = materialise(
        by_value.agg(*named(old="sum(old)", new="sum(1 - old)")), "levels"
    )
    cum_counts = (
        slice_by(value_counts, ["position"], ["level"])
        .with_running_sums(old="old", new="new")
        .rows
    )

    # A value is above the k-th decile boundary if at least k tenths of the training rows are below it.
    by_bin = cum_counts.groupBy(
        "position",
        *named(
            bin=f"least({BINS} * old_before DIV greatest(old_total, 1), {BINS - 1})"
        ),
    )
    max_cdf_gap = "max(abs(try_divide(old_before + old, old_total) - try_divide(new_before + new, new_total)))"
    proportions = {
        f"{dataset}_share": f"greatest(try_divide(sum({dataset}), max({dataset}_total)), {MIN_BIN_PROPORTION}D)"
        for dataset in ("old", "new")
    }
    metrics = named(
        training_rows="sum(old)",
        batch_rows="sum(new)",
        ks_distance="max(gap)",
        psi="IF(max(gap) IS NULL, NULL, sum((new_share - old_share) * ln(new_share / old_share)))",
    )
    bin_stats = by_bin.agg(
        *named(old="sum(old)", new="sum(new)", gap=max_cdf_gap, **proportions)
    )
    features = create_small_dataframe(
        training.sparkSession,
        {"position": "int", "feature": "string"},
        enumerate(feature_names),
    )
    report = features.join(
        bin_stats.groupBy("position").agg(*metrics), "position", "left"
    ).drop("position")
    return derive(
        report,
        training_rows="coalesce(training_rows, 0)",
        batch_rows="coalesce(batch_rows, 0)",
    )
