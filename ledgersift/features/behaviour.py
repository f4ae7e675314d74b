"""Features that compare a transaction's amount with its account and merchant category baselines.

For a transaction with no history, the mean defaults to its own amount and the standard deviation to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.features.groups import FeatureGroup
from ledgersift.functions.clock import DAY
from ledgersift.functions.columns import derive, named
from ledgersift.functions.money import LARGE_AMOUNT_THRESHOLD, pence_to_pounds
from ledgersift.functions.stats import (
    ALL_PARTS,
    OVERFLOW_SCALE,
    Moments,
    ratio_to_mean,
    zscore,
)
from ledgersift.operators.lookup import lookup
from ledgersift.operators.slices import SlicedFrame
from ledgersift.operators.timeline import (
    PENCE_COLUMN,
    CumulativeAggregate,
    LaggedSum,
    RollingAggregate,
)
from ledgersift.sources.scratch import materialise

MAX_DIFFERENCE = 100_000
RECENT_TRANSACTIONS = 7

_PRIOR = Moments.named("_prior_{}")
_MEAN_COMPARISONS = {
    "amount_vs_mean": f"least(greatest(amount_gbp - acct_mean, -{MAX_DIFFERENCE}D), {MAX_DIFFERENCE}D)",
    "amount_mean_ratio": ratio_to_mean("amount_gbp", "acct_mean"),
}

# Mean, standard deviation and maximum of all the account's prior amounts.
HISTORY = FeatureGroup(
    measures={
        **{
            f"_prior_{part}": CumulativeAggregate(expr)
            for part, expr in ALL_PARTS.items()
        },
        "_prior_max": CumulativeAggregate("amount_gbp", "max"),
    },
    steps=[
        {
            "acct_mean": _PRIOR.mean(otherwise="amount_gbp"),
            "acct_std": _PRIOR.sample_std(),
            "acct_max": "coalesce(_prior_max, amount_gbp)",
        },
        _MEAN_COMPARISONS,
    ],
)

# The subset of HISTORY that the models use. Supports amounts with fractional pence.
PRIOR_MEAN = FeatureGroup(
    measures={
        "_prior_n": CumulativeAggregate("1L"),
        "_prior_sum": CumulativeAggregate(PENCE_COLUMN),
    },
    steps=[
        {"acct_mean": "IF(_prior_n > 0, _prior_sum / (_prior_n * 100D), amount_gbp)"},
        _MEAN_COMPARISONS,
    ],
)

# Rolling statistics over the previous seven transactions. The models expect "7d" names, but the window is row-based.
RECENT_AMOUNTS = FeatureGroup(
    measures={
        "_recent_mean": RollingAggregate(f"avg({PENCE_COLUMN})", RECENT_TRANSACTIONS),
        "_recent_std": RollingAggregate(
            f"stddev_samp({PENCE_COLUMN})", RECENT_TRANSACTIONS
        ),
    },
    steps=[
        {
            "rolling_7d_mean": f"coalesce({pence_to_pounds('_recent_mean')}, amount_gbp)",
            "rolling_7d_std": f"coalesce({pence_to_pounds('_recent_std')}, 1D)",
        },
        {"rolling_7d_ratio": ratio_to_mean("amount_gbp", "rolling_7d_mean")},
    ],
)

# The weekly sum of squares is a difference of running sums, so with doubles a large amount would be lost to rounding
# after a much larger one. Squares of amounts up to this limit are summed exactly, as decimals in units of 1e8.
_DECIMAL_LIMIT = "1e20"
_LARGE_SQUARE = f"IF(amount_gbp BETWEEN {LARGE_AMOUNT_THRESHOLD} AND {_DECIMAL_LIMIT}, amount_gbp * amount_gbp / 1e8, NULL)"
_WEEK_PARTS = ALL_PARTS | {
    "large_squares": f"CAST({_LARGE_SQUARE} AS DECIMAL(38, 0))",
    "huge_squares": f"IF(amount_gbp > {_DECIMAL_LIMIT}, {ALL_PARTS['huge_squares']}, 0D)",
}
_WEEK = Moments.named("_week_{}")._replace(
    huge_squares=f"_week_huge_squares + DOUBLE(_week_large_squares) * 1e8 / {OVERFLOW_SCALE} / {OVERFLOW_SCALE}"
)

# Time-based window over the previous seven days, excluding the current transaction's second.
PAST_WEEK = FeatureGroup(
    measures={
        **{f"_{part}_to_now": LaggedSum(expr, 0) for part, expr in _WEEK_PARTS.items()},
        **{
            f"_{part}_to_last_week": LaggedSum(expr, 7 * DAY)
            for part, expr in _WEEK_PARTS.items()
        },
    },
    steps=[
        {
            f"_week_{part}": f"_{part}_to_now - _{part}_to_last_week"
            for part in _WEEK_PARTS
        },
        {
            "week_count": _WEEK.n,
            "week_mean": _WEEK.mean(otherwise="amount_gbp"),
            "week_std": _WEEK.sample_std(),
        },
        {"week_ratio": ratio_to_mean("amount_gbp", "week_mean")},
    ],
)

_CATEGORY_ZSCORE = f"nanvl({zscore('amount_gbp', 'category_mean', 'category_std')}, 0D)"


def with_account_zscore(sliced: SlicedFrame) -> SlicedFrame:
    """Add ``amount_zscore``, computed over all of the account's transactions, including later ones."""
    scaled_amount = f"({PENCE_COLUMN} / {OVERFLOW_SCALE})"
    with_stats = sliced.with_totals(
        _account_mean=f"avg({scaled_amount})",
        _account_std=f"stddev_pop({scaled_amount})",
    )
    return with_stats.derive(
        amount_zscore=f"nanvl({zscore(scaled_amount, '_account_mean', '_account_std')}, 0D)"
    )


def category_moments(df: DataFrame, sign: str = "1") -> DataFrame:
    """Aggregate amount ``Moments`` per category, without deduplicating. Rows whose ``sign`` is -1 are subtracted."""
    sum_exprs = {
        part: f"sum(IF({sign} > 0, {expr}, -({expr})))"
        for part, expr in ALL_PARTS.items()
    }
    return df.groupBy("category").agg(*named(**sum_exprs))


def compute_category_statistics(moments: DataFrame) -> DataFrame:
    """Compute and materialise the mean and population standard deviation of each non-empty category."""
    stat_columns = named(
        category_mean=Moments.named().mean(),
        category_std=Moments.named().population_std(),
    )
    return materialise(
        moments.where("n > 0").select("category", *stat_columns), "categories"
    )


def fit_category_statistics(df: DataFrame) -> DataFrame:
    return compute_category_statistics(category_moments(df))


def with_category_zscore(
    df: DataFrame, statistics: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the category's mean and standard deviation, and ``cat_amount_zscore`` (0 if the category is null)."""
    return derive(
        lookup(df, statistics, ["category"], like=like),
        cat_amount_zscore=_CATEGORY_ZSCORE,
    )


def with_group_zscore(
    df: DataFrame, output_column: str, *group_columns: str
) -> DataFrame:
    """Add the z-score of the amount within each group. The caller must check group sizes first.

    Amounts are scaled by the group's maximum absolute amount so that their squares cannot overflow.
    """
    window = f"OVER (PARTITION BY {', '.join(group_columns)})"
    scaled = derive(
        df, _relative=f"try_divide(amount_gbp, max(abs(amount_gbp)) {window})"
    )
    zscore_expr = zscore(
        "_relative", f"avg(_relative) {window}", f"stddev_pop(_relative) {window}"
    )
    return derive(scaled, **{output_column: zscore_expr}).drop("_relative")
