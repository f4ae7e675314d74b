"""Test the event-time conversion used to watermark the ledger streams."""

from datetime import datetime

from ledgersift.functions.clock import from_event_time, to_event_time
from ledgersift.sources.scratch import materialise
from tests.made_up import make_dataframe, make_payment


def test_event_time_preserves_microseconds_without_decimal_arithmetic(spark):
    timestamps = [
        datetime(1900, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 7, 1),
    ]
    df = materialise(
        make_dataframe(
            spark, [make_payment(n, txn_ts=ts) for n, ts in enumerate(timestamps)]
        ),
        "test",
    )
    assert (
        sorted(
            row[0] for row in df.selectExpr(from_event_time(to_event_time())).collect()
        )
        == timestamps
    )
    assert (
        "decimal"
        not in df.selectExpr(f"{to_event_time()} AS at")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
    )
