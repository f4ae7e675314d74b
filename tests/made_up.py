"""Builders for small test tables. All accounts, merchants, devices and payments are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgersift.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 4, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " Shop ",
    "SHOP",
    'a,"b"',
    "back\\",
    "two\nlines",
    "cr\r\nlf\r",
    "None",
    "N/A",
    "é",
    "é",
    "Ａ",
    "🛒",
]
EDGE_AMOUNTS = [
    0.0,
    0.01,
    5.0,
    5.01,
    484.99,
    485.0,
    500.0,
    1000.0,
    4850.0,
    5000.0,
    5000.01,
    9000.0,
    9999.0,
    9999.01,
    10000.0,
]


def make_payment(txn_number, minutes=0.0, pounds=10.0, **fields) -> dict:
    """Build a default ledger row, ``minutes`` after ``START`` and with no booking delay."""
    txn_ts = fields.pop("txn_ts", START + timedelta(minutes=minutes))
    return {
        "transaction_id": f"TXN-{txn_number:012d}",
        "txn_ts": txn_ts,
        "account_id": "ACC1",
        "account_type": "student",
        "merchant": "Shop",
        "category": "Groceries",
        "amount": pounds or 0.01,
        "currency": "GBP",
        "amount_gbp": pounds,
        "channel": "web",
        "location": "Town",
        "is_foreign": False,
        "device_id": "DEV-1",
        "ip_country": "GB",
        "true_label": 0,
        "anomaly_type": "normal",
        "booked_at": txn_ts,
        **fields,
    }


def make_message(message_number, txn_number, minutes=0.0, **fields) -> dict:
    """Build a default feed message for ``make_payment(txn_number)``, received ``minutes`` after ``START``."""
    row = {
        **make_payment(txn_number),
        "message_id": message_number,
        "received_at": START + timedelta(minutes=minutes),
        **fields,
    }
    return {name: row[name] for name in TABLE_SCHEMAS["txn_feed"]}


def make_item(**fields) -> dict:
    """Build a scoring request item with the required fields and any given in ``fields``."""
    return {
        "timestamp": "2024-05-01T10:00:00",
        "account_id": "ACC1",
        "merchant": "Shop",
        "amount": 25,
        **fields,
    }


def make_request(request_id, body, endpoint="batch") -> dict:
    """Build a request log row. A list or dict body is serialised to JSON; a string or ``None`` is left unchanged."""
    if isinstance(body, list | dict):
        body = json.dumps({"transactions": body} if isinstance(body, list) else body)
    return {
        "request_id": request_id,
        "received_at": START,
        "endpoint": endpoint,
        "body": body,
    }


def make_arrow_table(table_name, rows) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        ),
    )


def make_dataframe(spark, rows, table_name="bank_transactions"):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        ", ".join(f"{c} {dtype}" for c, dtype in TABLE_SCHEMAS[table_name].items()),
    )


def make_background_rows(spark, n_accounts, table_name="bank_transactions"):
    """Build a DataFrame with two normal transactions per account, within the hour after ``START``."""
    template_df = make_dataframe(
        spark,
        [make_payment(0) if table_name == "bank_transactions" else make_message(0, 0)],
        table_name,
    )
    overrides = {
        "transaction_id": "concat('TXN-X', md5(STRING(n)))",
        "message_id": "-1L - n",
        "account_id": "concat('ACC', n DIV 2)",
        "txn_ts": "txn_ts + pmod(hash(n), 3600) * INTERVAL 1 SECOND",
        **dict.fromkeys(
            ["amount", "amount_gbp"], "(1 + pmod(xxhash64(n), 90000)) / 100D"
        ),
    }
    numbered_df = (
        spark.range(2 * n_accounts, numPartitions=2).toDF("n").crossJoin(template_df)
    )
    return numbered_df.selectExpr(
        *(
            f"{overrides.get(column, column)} AS {column}"
            for column in TABLE_SCHEMAS[table_name]
        )
    )


def write_tables(output_dir, **tables) -> str:
    """Write each table's rows to Parquet. Tables that are not given are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_ledger(seed=7) -> list[dict]:
    """Build ledger rows covering tied timestamps, exact window boundaries, threshold amounts, nulls and unusual text."""
    rng = random.Random(seed)
    txn_numbers = iter(rng.sample(range(10**6), 2_000))
    offsets = [
        0,
        0,
        1e-6,
        0.5,
        1,
        599,
        600,
        600.000001,
        3599,
        3600,
        3601,
        6 * 3600,
        8 * 3600,
        86_400,
        72 * 3600,
        144 * 3600,
    ]
    delays = [0, 0, 0, 60, 5 * 3600, 72 * 3600, 72 * 3600 + 1e-6, 40 * 86_400, -120]
    accounts = ["HOT"] * 6 + [None, None, "", "hot", *(f"ACC{n}" for n in range(8))]
    # Include a DST gap: New York skips 02:00-03:00 on 10 March 2024.
    base_times = [
        datetime(2024, 2, 27, 23),
        datetime(2024, 3, 10, 1),
        datetime(2024, 3, 31, 23),
        datetime(2024, 4, 14, 4),
    ]
    rows = []

    def add_payment(txn_ts, pounds, **fields):
        booked_at = txn_ts + timedelta(seconds=fields.pop("delay", 0))
        rows.append(
            make_payment(
                next(txn_numbers),
                txn_ts=txn_ts,
                pounds=pounds,
                booked_at=booked_at,
                **fields,
            )
        )

    for _ in range(700):
        account = rng.choice(accounts)
        add_payment(
            rng.choice(base_times)
            + timedelta(seconds=rng.choice(offsets) + rng.choice(offsets)),
            rng.choice(
                [
                    rng.choice(EDGE_AMOUNTS),
                    rng.randrange(48_000, 52_000) / 100,
                    rng.randrange(20_000) / 100,
                ]
            ),
            delay=rng.choice(delays),
            account_id=account,
            amount=rng.choice([0.5, 12.5, 500.0, 999.99, 1000.0, 8000.0, 8000.01]),
            merchant=rng.choice(["Shop"] * 8 + [None, *EDGE_CASE_TEXTS]),
            category=rng.choice(["Groceries", "Groceries", None, *EDGE_CASE_TEXTS]),
            currency=rng.choice(["GBP", "GBP", "gbp", "EUR", "JPY", "XXX", ""]),
            channel=rng.choice(["web", "WEB", "", None]),
            is_foreign=rng.choice([True, False, None]),
            device_id=rng.choice(
                [f"DEV-{account}"] * 3
                + [
                    "N/A",
                    "",
                    None,
                    "UNKNOWN-DEVICE",
                    "UNKNOWN-DEVICE-2",
                    "unknown-device",
                ]
            ),
            ip_country=rng.choice(["GB", "GB", "gb", "NA", "", None]),
            true_label=rng.choice([0, 0, 0, 1, None]),
            anomaly_type=rng.choice(
                ["normal", "round_trip", "structuring", "LARGE_fraud", None]
            ),
        )
    for n in range(60):
        add_payment(base_times[1], 2.5, account_id="HOT")
        add_payment(
            base_times[2] + timedelta(minutes=10 * n, microseconds=n // 20),
            1.0,
            account_id="TESTER",
            delay=n % 3 * 86_400,
        )
    for n in range(10):
        add_payment(
            START + timedelta(days=n),
            19.99 if n else 700.07,
            account_id="EXACTLY-THREE",
            device_id=None,
        )
        add_payment(
            START + timedelta(days=n),
            0.1,
            account_id="CONSTANT",
            category="Constant",
            merchant=None,
            device_id="N/A",
        )
        add_payment(
            START + timedelta(days=n), 0.0, account_id="ZERO", device_id="DEV-ACC0"
        )
        for link in (n, n + 1):
            add_payment(
                START,
                3.0 + link,
                account_id=f"CHAIN{9 - n}",
                device_id=f"DEV-LINK{link}",
                merchant="Island",
            )
    for n in range(130):
        add_payment(
            START + timedelta(hours=n),
            20.0 + n % 3 if n != 99 else 50_000.0,
            account_id="SPIKE",
            device_id="DEV-SPIKE",
        )
    add_payment(
        datetime(2031, 1, 1),
        1.0,
        account_id="FUTURE",
        device_id=None,
        delay=(base_times[0] - datetime(2031, 1, 1)).total_seconds(),
    )
    add_payment(
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        1.0,
        account_id="PAST",
        device_id=None,
    )
    rows += rng.sample(rows, 40) + [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def make_edge_case_feed(ledger, seed=8) -> list[dict]:
    """Build feed messages covering ledger and feed corrections, tied timestamps, duplicates and every validation failure."""
    rng = random.Random(seed)
    transaction_ids = [row["transaction_id"] for row in ledger[:40]] + [
        f"TXN-NEW-{n}" for n in range(60)
    ]
    rows = [
        make_message(
            message_number,
            0,
            minutes=rng.randrange(12) * 10_000,
            transaction_id=rng.choice(transaction_ids),
            txn_ts=rng.choice(
                [None, *(START + timedelta(hours=11 * n) for n in range(40))]
            ),
            account_id=rng.choice(
                ["HOT", "HOT", "ACC1", "CONSTANT", "SPIKE", "NEW", "", None]
            ),
            merchant=rng.choice(["Shop", "Shop", None, *EDGE_CASE_TEXTS]),
            amount=rng.choice(
                [
                    None,
                    0.0,
                    -1.0,
                    0.1,
                    0.03,
                    0.05,
                    0.2,
                    25.0,
                    500.0,
                    1000.0,
                    20_000.0,
                    12_345.67,
                ]
            ),
            currency=rng.choice(["GBP", "gbp", "EUR", "JPY", "XXX", "", None]),
            device_id=rng.choice(["DEV-1", None]),
        )
        for message_number in rng.sample(range(10**12), 300)
    ]
    return rows + rng.sample(rows, 30)


def write_edge_case_tables(output_dir) -> str:
    ledger = make_edge_case_ledger()
    limits = [
        ("standard", 10_000.0, 5, 20, 5_000.0, 500.0),
        ("any", 1.0, 1, 1, 1.0, 1.0),
        ("it's none", 1e9, 10**6, 10**6, 1e9, 1e9),
    ]
    return write_tables(
        output_dir,
        bank_transactions=ledger,
        txn_feed=make_edge_case_feed(ledger),
        accounts=[
            {"account_id": "HOT", "account_type": "business"},
            {"account_id": "ACC1"},
        ],
        merchants=[
            {"merchant": "Shop", "category": "Groceries"},
            {"merchant": "é", "category": "Cafes"},
            {"merchant": ""},
        ],
        fx_rates=[
            {"currency": "GBP", "rate": 1.0},
            {"currency": "EUR", "rate": 0.5},
            {"currency": "JPY", "rate": 0.00497},
        ],
        rule_settings=[
            dict(zip(TABLE_SCHEMAS["rule_settings"], row)) for row in limits
        ],
    )
