"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Mapping

TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "txn_ts": "timestamp_ntz",
    "account_id": "string",
    "account_type": "string",
    "merchant": "string",
    "category": "string",
    "amount": "double",
    "currency": "string",
    "amount_gbp": "double",
    "channel": "string",
    "location": "string",
    "is_foreign": "boolean",
    "device_id": "string",
    "ip_country": "string",
    "true_label": "int",
    "anomaly_type": "string",
}

TABLE_SCHEMAS = {
    "bank_transactions": {**TRANSACTION_SCHEMA, "booked_at": "timestamp_ntz"},
    "txn_feed": {
        "message_id": "bigint",
        "received_at": "timestamp_ntz",
        "transaction_id": "string",
        "txn_ts": "timestamp_ntz",
        "account_id": "string",
        "merchant": "string",
        "amount": "double",
        "currency": "string",
        "channel": "string",
        "location": "string",
        "device_id": "string",
        "ip_country": "string",
    },
    "txn_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "endpoint": "string",
        "body": "string",
    },
    "accounts": {
        "account_id": "string",
        "account_type": "string",
        "home_location": "string",
    },
    "merchants": {
        "merchant": "string",
        "category": "string",
        "avg_amount": "double",
        "std": "double",
    },
    "fx_rates": {"currency": "string", "rate": "double"},
    "rule_settings": {
        "setting_name": "string",
        "large_transaction_threshold": "double",
        "velocity_1h_threshold": "int",
        "velocity_24h_threshold": "int",
        "amount_velocity_1h_threshold": "double",
        "round_amount_threshold": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
