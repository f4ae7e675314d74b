"""Validate logged scoring requests and flatten them into transactions.

Each body is parsed once into a VARIANT, so duplicate keys are resolved before its structure is validated. Each item
is then read as a string map, which, unlike a struct, distinguishes a missing field from a null one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, named
from ledgersift.functions.money import HOME_CURRENCY, convert_currency
from ledgersift.functions.parsing import parse_iso_timestamp, parse_number
from ledgersift.functions.risk import HOME_COUNTRY
from ledgersift.operators.lookup import lookup

MAX_ITEMS = 10_000
ACCEPTED = "accepted"
IS_ACCEPTED = f"status = '{ACCEPTED}'"
ITEM_KEY = ("request_id", "item_index")

# Defaults for optional string fields: (value if missing, value if null or empty).
TEXT_DEFAULTS = {
    "account_type": ("medium_spender", "medium_spender"),
    "category": ("Online Shopping", "Other"),
    "channel": ("mobile_app", "web"),
    "location": ("London", "Unknown"),
    "device_id": ("DEV-ABCD1234", "N/A"),
    "ip_country": (HOME_COUNTRY, HOME_COUNTRY),
}
GENERATED_ID_FORMAT = "TXN-API-%06d"

_AMOUNT = parse_number("item.amount")
_TIMESTAMP = parse_iso_timestamp("item.timestamp")
_REQUIRED_FIELDS = ("timestamp", "account_id", "merchant", "amount")

# One invalid item rejects the whole request. The reason is the first error listed here that applies to any item.
_ITEM_ERROR_CONDITIONS = {
    "missing_field": " OR ".join(
        [
            *(f"item.{name} IS NULL" for name in _REQUIRED_FIELDS),
            "(map_contains_key(item, 'currency') AND item.currency IS NULL)",
        ]
    ),
    "bad_amount": f"({_AMOUNT} > 0) IS NOT TRUE",
    "bad_timestamp": f"{_TIMESTAMP} IS NULL",
}

ALLOW_DUPLICATE_KEYS_CONF_KEY = "spark.sql.variant.allowDuplicateKeys"


def validate(requests: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, adding ``status``, ``item_count``, ``bad_items`` and parsed ``items``.

    Duplicate JSON keys resolve to the last value. Spark supports this only through ``ALLOW_DUPLICATE_KEYS_CONF_KEY``,
    which it reads at execution time, so this function enables that setting for the whole session.
    """
    requests.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF_KEY, "true")
    # The parser ignores content after the first JSON value. Wrap the body in an array with its own hash as a sentinel,
    # which the body cannot contain: the hash is the second element only if the body is exactly one value.
    parsed_sql = """try_parse_json(concat('[', body, ',"', seal, '"]'))"""
    items_sql = (
        "CASE WHEN try_variant_get(parsed, '$[1]', 'string') IS DISTINCT FROM seal THEN NULL"
        " WHEN endpoint = 'single' THEN array(try_variant_get(parsed, '$[0]', 'map<string, string>'))"
        " ELSE try_variant_get(parsed, '$[0].transactions', 'array<map<string, string>>') END"
    )
    error_cases = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(_ITEM_ERROR_CONDITIONS.values())
    )
    status_sql = (
        f"CASE WHEN items IS NULL THEN 'malformed' WHEN size(items) NOT BETWEEN 1 AND {MAX_ITEMS} THEN 'batch_size'"
        f" ELSE coalesce(get(array{tuple(_ITEM_ERROR_CONDITIONS)}, array_min(faults)), '{ACCEPTED}') END"
    )
    steps = {
        "parsed": parsed_sql,
        "entries": items_sql,
        "items": "IF(forall(entries, item -> item IS NOT NULL), entries, NULL)",
        "faults": f"array_compact(transform(items, item -> CASE {error_cases} END))",
    }
    df = derive(requests.dropDuplicates(["request_id"]), seal="sha2(body, 256)")
    # Wrap each step in a generator so it is evaluated once: the optimizer cannot inline it into downstream filters.
    for name, sql in steps.items():
        df = derive(df, **{name: f"explode(array({sql}))"})
    validation_columns = named(
        status=status_sql,
        item_count="array_size(items)",
        bad_items="array_size(faults)",
    )
    return df.select(*requests.columns, *validation_columns, "items")


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return rejected requests with their original payload and the rejection ``reason``."""
    return validated.where(f"NOT {IS_ACCEPTED}").selectExpr(
        "request_id", "received_at", "endpoint", "body", "status AS reason"
    )


def conform(validated: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Explode accepted requests into one typed row per item, applying defaults so that no value is null.

    A missing ``amount_gbp`` defaults to ``amount``, converted to GBP if ``rates`` is provided.
    """

    def build_text_field_sql(name: str) -> str:
        if_missing, if_blank = TEXT_DEFAULTS[name]
        return f"IF(map_contains_key(item, '{name}'), coalesce(nullif(item.{name}, ''), '{if_blank}'), '{if_missing}')"

    items_df = validated.where(IS_ACCEPTED).selectExpr(
        "request_id", "posexplode(items) AS (item_index, item)"
    )
    typed_df = items_df.select(
        *ITEM_KEY,
        *named(
            transaction_id=f"coalesce(nullif(item.transaction_id, ''), format_string('{GENERATED_ID_FORMAT}', item_index))",
            txn_ts=_TIMESTAMP,
            account_id="item.account_id",
            account_type=build_text_field_sql("account_type"),
            merchant="item.merchant",
            category=build_text_field_sql("category"),
            amount=_AMOUNT,
            currency=f"coalesce(item.currency, '{HOME_CURRENCY}')",
            amount_gbp=f"nullif({parse_number('item.amount_gbp')}, 0D)",
            channel=build_text_field_sql("channel"),
            location=build_text_field_sql("location"),
            is_foreign="coalesce(try_cast(item.is_foreign AS BOOLEAN), false)",
            device_id=build_text_field_sql("device_id"),
            ip_country=build_text_field_sql("ip_country"),
        ),
    )
    if rates is None:
        return derive(typed_df, amount_gbp="coalesce(amount_gbp, amount)")
    with_rates_df = lookup(typed_df, rates, ["currency"], ITEM_KEY)
    return derive(
        with_rates_df,
        amount_gbp=f"coalesce(amount_gbp, {convert_currency('amount', 'rate')})",
    ).select(typed_df.columns)
