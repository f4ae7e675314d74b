"""Bounded samples for fitting models."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import named
from ledgersift.llm.rows import unwrap, wrap
from ledgersift.sources.scratch import materialise

MAX_GROUPS = 1_000
BINS = 256


def bounded_sample(df: DataFrame, limit: int, per: str = "''") -> DataFrame:
    """Sample up to ``limit`` distinct rows for each non-null value of ``per``, taking the smallest hashes.

    About twice the limit is materialised, and a histogram of the hashes determines the cutoff, so a large
    stratum yields just under ``limit`` rows. The sample does not depend on row order or partitioning.
    """
    hashed_df = wrap(
        df,
        stratum=f"STRING({per})",
        draw="shiftrightunsigned(xxhash64(*), 11) / pow(2, 53)",
    )
    stratum_sizes = (
        hashed_df.groupBy("stratum")
        .agg(*named(n="approx_count_distinct(draw)"))
        .limit(MAX_GROUPS + 1)
        .collect()
    )
    if len(stratum_sizes) > MAX_GROUPS:
        raise ValueError(f"{per} has more than {MAX_GROUPS} values")
    bin_widths = {
        stratum: (2 * limit + 20) / n / BINS
        for stratum, n in stratum_sizes
        if stratum is not None
    }
    binned_df = hashed_df.withColumn(
        "bin", F.floor(F.col("draw") / _lookup_by_stratum(bin_widths))
    )
    candidates_df = materialise(
        binned_df.where(f"bin < {BINS}").dropDuplicates(["stratum", "draw"]), "sample"
    )

    cumulative_counts, cutoff_bins = Counter(), {}
    for stratum, bin_id, bin_size in sorted(
        candidates_df.groupBy("stratum", "bin").count().collect()
    ):
        cumulative_counts[stratum] += bin_size
        if cumulative_counts[stratum] <= limit:
            cutoff_bins[stratum] = bin_id
    return unwrap(candidates_df.where(F.col("bin") <= _lookup_by_stratum(cutoff_bins)))


def _lookup_by_stratum(values: dict[str, float]) -> Column:
    if not values:
        return F.lit(None).cast("double")
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("stratum")
    ]
