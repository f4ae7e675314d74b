"""Account-level usage and diversity features for merchants, IP countries and devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.clock import month_start
from ledgersift.functions.columns import derive, named, existing_columns, union_all
from ledgersift.operators.slices import SlicedFrame
from ledgersift.operators.timeline import ACCOUNT_KEY
from ledgersift.sources.scratch import ZSTD_OPTIONS, materialise
from ledgersift.sources.tables import deduplicate_transactions

NO_DEVICE = "N/A"
SKETCH_BITS = 12

# Maps each input column to its output column, an aggregate over each ``value`` and its count (``uses``), and
# the default for accounts with no non-null values.
_PROFILE_AGGREGATES = {
    "merchant": ("acct_merchant_diversity", "count(value)", "0"),
    "ip_country": ("acct_ip_diversity", "count(value)", "0"),
    "device_id": (
        "acct_primary_device",
        "min(struct(-uses, value)).value",
        f"'{NO_DEVICE}'",
    ),
}


def account_profile(df: DataFrame, keys: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Return each account's distinct merchant and IP country counts and most frequent device (lowest ID on a tie).

    Each aggregate is included only if ``df`` has its input column. Rows are not deduplicated.
    """
    aggregates = {}
    for column in existing_columns(df, *_PROFILE_AGGREGATES):
        name, agg_expr, _ = _PROFILE_AGGREGATES[column]
        value_counts = df.groupBy(*keys, *named(value=column)).agg(
            *named(uses=f"count({column})")
        )
        aggregates[name] = value_counts.groupBy(*keys).agg(*named(**{name: agg_expr}))
    return (
        union_all(*aggregates.values())
        .groupBy(*keys)
        .agg(*named(**{name: f"max({name})" for name in aggregates}))
    )


def with_account_profile(
    timeline: SlicedFrame, profile: DataFrame | None = None
) -> SlicedFrame:
    """Add the ``account_profile`` columns, computing them from the timeline if ``profile`` is not given."""
    profile = (
        account_profile(timeline.base, timeline.cuts.keys)
        if profile is None
        else profile
    )
    defaults = {
        name: default
        for name, _, default in _PROFILE_AGGREGATES.values()
        if name in profile.columns
    }
    return timeline.attach(
        derive(
            profile,
            **{
                name: f"coalesce({name}, {default})"
                for name, default in defaults.items()
            },
        )
    )


def with_merchant_frequency(timeline: SlicedFrame) -> SlicedFrame:
    """Add the total transaction count per account and merchant, and flag each pair's first transaction."""
    return timeline.with_running_sums(within=["merchant"], _visits="1").derive(
        merchant_acct_freq="_visits_total",
        is_new_merchant="IF(_visits_before = 0, 1, 0)",
    )


def account_entropy(transactions: DataFrame) -> DataFrame:
    """Compute each account's merchant, IP country and joint Shannon entropy, in bits."""
    df = deduplicate_transactions(
        transactions, "account_id", "merchant", "ip_country"
    ).where("account_id IS NOT NULL")
    # Pre-aggregate by pair so that a task holds at most one group per row, then roll up to the per-column counts.
    pairs = materialise(
        df.groupBy(*ACCOUNT_KEY, "merchant", "ip_country").agg(*named(uses="count(*)")),
        "pairs",
        ZSTD_OPTIONS,
    )

    def entropy_sql(*columns: str) -> str:
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        total, weighted_log_sum = (
            f"sum({term}) FILTER (WHERE {not_null})"
            for term in ("uses", "uses * log2(uses)")
        )
        return f"IF(count_if({not_null}) = 1, 0D, log2({total}) - {weighted_log_sum} / {total})"

    def compute_column_entropy(output_column: str, column: str) -> DataFrame:
        value_counts = pairs.groupBy(*ACCOUNT_KEY, column).agg(*named(uses="sum(uses)"))
        return value_counts.groupBy(*ACCOUNT_KEY).agg(
            *named(**{output_column: entropy_sql(column)})
        )

    entropies = union_all(
        pairs.groupBy(*ACCOUNT_KEY).agg(
            *named(
                transactions="sum(uses)",
                joint_entropy=entropy_sql("merchant", "ip_country"),
            )
        ),
        compute_column_entropy("merchant_entropy", "merchant"),
        compute_column_entropy("ip_entropy", "ip_country"),
    )
    output_columns = "transactions", "merchant_entropy", "ip_entropy", "joint_entropy"
    return entropies.groupBy(*ACCOUNT_KEY).agg(
        *named(**{name: f"max({name})" for name in output_columns})
    )


def monthly_diversity_sketches(transactions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of merchants and IP countries per account and month, each at most a few kilobytes."""
    # Sketches ignore empty strings, which are valid values here, so add a prefix to ensure they are counted.
    return (
        transactions.where("account_id IS NOT NULL")
        .groupBy("account_id", *named(month_start=month_start()))
        .agg(
            *named(
                merchants=f"hll_sketch_agg(concat('=', merchant), {SKETCH_BITS})",
                ip_countries=f"hll_sketch_agg(concat('=', ip_country), {SKETCH_BITS})",
            )
        )
    )


def estimate_diversity(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct counts per account."""
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("merchants", "ip_countries")
    }
    return sketches.groupBy("account_id").agg(
        *named(active_months="INT(count(*))", **estimates)
    )
