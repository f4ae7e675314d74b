"""Monetary arithmetic. Sums and comparisons use whole pence so that they are exact.

Each sum has two components: ordinary amounts as integer pence, and oversized amounts as floating-point pounds.
This prevents overflow and limits precision loss to the sums that contain an oversized amount.
"""

HOME_CURRENCY = "GBP"
# Amounts at or above this threshold (in pounds) could overflow an integer sum of pence.
LARGE_AMOUNT_THRESHOLD = 10**12


def pence(amount: str = "amount_gbp") -> str:
    """Convert a booked amount of any size to whole pence, as a double, for comparison and sorting."""
    return f"rint({amount} * 100D)"


def ordinary_pence(amount: str = "amount_gbp") -> str:
    """Return the integer component of a sum: the amount in pence, or 0 if it is oversized."""
    return f"IF({amount} < {LARGE_AMOUNT_THRESHOLD}, BIGINT({pence(amount)}), 0L)"


def oversized_pounds(amount: str = "amount_gbp") -> str:
    """Return the floating-point component of a sum: the amount in pounds if it is oversized, otherwise 0."""
    return f"IF({amount} >= {LARGE_AMOUNT_THRESHOLD}, {amount}, 0D)"


def decimal_pence(amount: str = "amount_gbp") -> str:
    """Convert to whole pence as a decimal with headroom for summing; null for 1e25 pounds or more."""
    return f"CAST(try_cast({amount} AS DECIMAL(27, 2)) * 100 AS DECIMAL(28, 0))"


def fractional_pence(amount: str = "amount_gbp") -> str:
    """Convert to pence as a double, keeping fractions. Amounts with two decimal places give exact integers."""
    return f"IF(rint({amount} * 100D) / 100 = {amount}, rint({amount} * 100D), {amount} * 100D)"


def pence_to_pounds(amount_in_pence: str) -> str:
    return f"(({amount_in_pence}) / 100D)"


def sum_pounds(amount: str = "amount_gbp", condition: str = "true") -> str:
    """Build an aggregate for the exact sum of amounts matching ``condition``, or 0 if no rows match."""
    pence_sum, oversized_sum = (
        f"coalesce(sum(IF({condition}, {part(amount)}, 0)), 0)"
        for part in (ordinary_pence, oversized_pounds)
    )
    return f"({pence_to_pounds(pence_sum)} + {oversized_sum})"


def convert_currency(amount: str, rate: str) -> str:
    """Multiply the amount by the rate (1 if null) in exact decimal arithmetic, rounding half-even to pence.

    The amount is cast to the highest-scale decimal type that fits, to preserve its precision. An amount too large
    for any of these types has no pence to round and is multiplied without casting.
    """
    rate = f"coalesce({rate}, 1D)"
    products = (
        f"try_cast({amount} AS DECIMAL(24, {scale})) * try_cast({rate} AS DECIMAL(13, 5))"
        for scale in (20, 13, 6, 0)
    )
    return f"coalesce({', '.join(f'DOUBLE(bround({product}, 2))' for product in products)}, {amount} * {rate})"


def is_multiple_of(amount: str, step: str | float) -> str:
    """Check whether the amount is a positive integer multiple of ``step``."""
    remainder = f"IF({step} = rint({step}), {amount} % {step}, {fractional_pence(amount)} % {fractional_pence(str(step))})"
    return f"({amount} > 0 AND {remainder} = 0)"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < DOUBLE('Infinity'))"
