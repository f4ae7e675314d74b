"""Date parts, time-of-day flags and cyclical encodings."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgersift.functions.clock import day_name, epoch_seconds, is_night
from ledgersift.functions.columns import derive, double, flag


def _cyclical_encoding(
    trig_func: Callable[[float], float], column: str, period: int
) -> str:
    """Encode a periodic column with sine or cosine, so 23:00 is adjacent to midnight and Sunday to Monday."""
    # Round so that mathematically equal values, such as the sines of 30 and 150 degrees, are also equal as floats.
    values = (
        round(trig_func(math.tau * step / period), 13) + 0.0 for step in range(period)
    )
    return f"array({', '.join(map(double, values))})[{column}]"


def with_temporal_features(df: DataFrame) -> DataFrame:
    """Add temporal features derived from ``txn_ts``. Weekdays are numbered from Monday = 0."""
    date_parts_df = derive(
        df,
        txn_date="DATE(txn_ts)",
        ts_unix=epoch_seconds(),
        hour="hour(txn_ts)",
        day_of_week="weekday(txn_ts)",
        day_name=day_name("weekday(txn_ts)"),
        month="month(txn_ts)",
        day_of_month="dayofmonth(txn_ts)",
    )
    return derive(
        date_parts_df,
        is_weekend=flag("day_of_week >= 5"),
        is_night=flag(is_night()),
        is_morning=flag("hour BETWEEN 6 AND 9"),
        hour_sin=_cyclical_encoding(math.sin, "hour", 24),
        hour_cos=_cyclical_encoding(math.cos, "hour", 24),
        dow_sin=_cyclical_encoding(math.sin, "day_of_week", 7),
        dow_cos=_cyclical_encoding(math.cos, "day_of_week", 7),
    )
