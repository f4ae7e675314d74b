"""Statistics computed from exact integer sums.

Sums of pence and of their squares can be added and subtracted in any order without losing precision, so
results are bit-for-bit identical regardless of partitioning, and identical amounts have a standard
deviation of exactly 0. Oversized amounts are summed separately, in floating point.
"""

from __future__ import annotations

from typing import NamedTuple

from ledgersift.functions.money import (
    LARGE_AMOUNT_THRESHOLD,
    ordinary_pence,
    oversized_pounds,
    pence_to_pounds,
)

EPSILON = 1e-9
MAX_RATIO = 50
# A power of two, so scaling is lossless. After scaling, the squares of a penny and of 1e300 pounds both fit a double.
OVERFLOW_SCALE = f"{2.0**500!r}D"


def square(int_expr: str) -> str:
    return f"CAST({int_expr} AS DECIMAL(18, 0)) * CAST({int_expr} AS DECIMAL(18, 0))"


def squared_deviations(count: str, total: str, sum_squares: str) -> str:
    """Return the sum of squared deviations from the mean. Requires a positive count.

    To avoid catastrophic cancellation, deviations from the integer part of the mean use decimal arithmetic.
    Only the small correction for the fractional part uses floating point.
    """
    remainder = f"({total} % {count})"
    shifted_squares = f"{sum_squares} - CAST({total} DIV {count} AS DECIMAL(18, 0)) * ({total} + {remainder})"
    return f"(DOUBLE({shifted_squares}) - DOUBLE({remainder}) * {remainder} / {count})"


class Moments(NamedTuple):
    """SQL expressions for the counts, sums and sums of squares of a set of amounts. Fields are additive across sets.

    ``pence`` and ``squares`` cover ordinary amounts. ``n_huge`` counts oversized amounts, so their residual rounding
    error can be discarded once they have all been subtracted. The derived statistics are in pounds.
    """

    n: str
    pence: str
    n_huge: str
    huge: str
    squares: str
    huge_squares: str

    @classmethod
    def named(cls, template: str = "{}") -> Moments:
        """Build the column names or expressions by substituting each field name into ``template``."""
        return cls(*map(template.format, cls._fields))

    def total(self) -> str:
        return f"({pence_to_pounds(self.pence)} + {self._oversized()})"

    def mean(self, otherwise: str = "NULL") -> str:
        return f"IF({self.n} > 0, {self.pence} / ({self.n} * 100D) + {self._oversized()} / {self.n}, {otherwise})"

    def sample_std(self) -> str:
        """Return the sample standard deviation, or 1 if there are fewer than two amounts."""
        return f"IF({self.n} > 1, {self._std(f'({self.n} - 1)')}, 1D)"

    def population_std(self) -> str:
        return self._std(self.n)

    def _oversized(self) -> str:
        """Return the sum of oversized amounts, clamped to at least their count times the threshold.

        The lower bound covers amounts lost to rounding when a much larger one is added and later subtracted.
        """
        return f"IF({self.n_huge} > 0, greatest(nanvl({self.huge}, 0D), {self.n_huge} * {LARGE_AMOUNT_THRESHOLD}D), 0D)"

    def _std(self, divisor: str) -> str:
        exact_std = f"sqrt({squared_deviations(self.n, self.pence, self.squares)} / {divisor}) / 100"
        scaled_squares = f"({self.huge_squares} + DOUBLE({self.squares}) / 1e4 / {OVERFLOW_SCALE} / {OVERFLOW_SCALE})"
        explained_ratio = f"try_divide(pow({self.total()} / {OVERFLOW_SCALE}, 2), {self.n} * {scaled_squares})"
        # Round the fraction of the sum of squares not explained by the mean, so identical amounts have zero variance.
        approx_std = f"sqrt(greatest({scaled_squares} * (rint(1e14 * (1 - {explained_ratio})) / 1e14), 0D) / {divisor}) * {OVERFLOW_SCALE}"
        return f"IF({self.n_huge} > 0, {approx_std}, {exact_std})"


# Per-row contributions to the moments needed for a total, a mean and a standard deviation.
TOTAL_PARTS = {
    "pence": ordinary_pence(),
    "n_huge": f"BIGINT(amount_gbp >= {LARGE_AMOUNT_THRESHOLD})",
    "huge": oversized_pounds(),
}
MEAN_PARTS = {"n": "1L", **TOTAL_PARTS}
SQUARE_PARTS = {
    "squares": square(ordinary_pence()),
    "huge_squares": f"pow({oversized_pounds()} / {OVERFLOW_SCALE}, 2)",
}
ALL_PARTS = MEAN_PARTS | SQUARE_PARTS


def zscore(value: str, mean: str, std: str) -> str:
    """Return the z-score, or 0 if the standard deviation is zero or any input is null."""
    return f"coalesce(try_divide({value} - {mean}, {std}), 0D)"


def ratio_to_mean(value: str, mean: str) -> str:
    """Return ``value / mean``, capped at 50. A mean of 0 is treated as 1."""
    return f"least({value} / IF({mean} = 0, 1D, {mean}), {MAX_RATIO}D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return f"coalesce(try_divide(DOUBLE({numerator}), {denominator}), 0D)"


def rescale(value: str, min_value: str, max_value: str) -> str:
    """Apply min-max scaling and clip the result to [0, 1]."""
    return f"least(greatest(({value} - {min_value}) / ({max_value} - {min_value} + {EPSILON}), 0D), 1D)"
