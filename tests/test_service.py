"""Tests for the scoring service. All requests are synthetic, and many are intentionally invalid."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from ledgersift.plans import service
from ledgersift.service.requests import conform, get_rejected_requests, validate
from tests import brute_force
from tests.made_up import START, make_dataframe, make_item, make_request, write_tables
from tests.support import assert_same_rows, index_by, query_duckdb, to_records

VALID_ITEM_JSON = json.dumps(make_item())


def make_item_without(name):
    return {field: value for field, value in make_item().items() if field != name}


VALIDATION_CASES = [
    ("single", make_item(), "accepted", 1, 0),
    ("single", f"\n {VALID_ITEM_JSON}\n", "accepted", 1, 0),
    (
        "single",
        make_item(amount="12.5", account_id="", memo={"a": [1]}, Amount=-1),
        "accepted",
        1,
        0,
    ),
    ("single", make_item(timestamp="2024-03-10 02:30:00.123456"), "accepted", 1, 0),
    ("batch", [make_item(), make_item()], "accepted", 2, 0),
    ("batch", [make_item()] * 10_000, "accepted", 10_000, 0),
    ("batch", [make_item()] * 10_001, "batch_size", 10_001, 0),
    ("batch", [], "batch_size", 0, 0),
    *(
        ("single", body, "malformed", None, None)
        for body in (
            None,
            "",
            "null",
            "7",
            '"text"',
            "a=b",
            VALID_ITEM_JSON[:-1],
            VALID_ITEM_JSON + "x",
            VALID_ITEM_JSON + "}",
            f"{VALID_ITEM_JSON},{VALID_ITEM_JSON}",
            f"[{VALID_ITEM_JSON}]",
        )
    ),
    ("single", VALID_ITEM_JSON.replace('"', "'"), "malformed", None, None),
    *(
        ("batch", body, "malformed", None, None)
        for body in (
            None,
            "",
            "{}",
            VALID_ITEM_JSON,
            f"[{VALID_ITEM_JSON}]",
            [make_item(), 3],
            [make_item(), None],
            [""],
        )
    ),
    ("batch", {"transactions": make_item()}, "malformed", None, None),
    ("batch", {"transactions": None}, "malformed", None, None),
    ("batch", {"Transactions": [make_item()]}, "malformed", None, None),
    *(
        ("single", make_item_without(name), "missing_field", 1, 1)
        for name in make_item()
    ),
    ("single", {}, "missing_field", 1, 1),
    ("single", make_item(merchant=None), "missing_field", 1, 1),
    ("single", make_item(currency=None), "missing_field", 1, 1),
    *(
        ("single", make_item(amount=invalid_amount), "bad_amount", 1, 1)
        for invalid_amount in (0, -1.5, "", "twelve", "12d", "NaN", "1e999")
    ),
    *(
        ("single", make_item(timestamp=invalid_ts), "bad_timestamp", 1, 1)
        for invalid_ts in (
            "",
            "2024",
            "2024-05-01",
            "2023-02-29T10:00:00",
            "2024-05-01T25:00:00",
        )
    ),
    ("batch", f'{{"transactions":[{VALID_ITEM_JSON}]}},"x":1', "malformed", None, None),
    (
        "batch",
        f'{{"transactions":[{VALID_ITEM_JSON}]}},"complete":true}} junk',
        "malformed",
        None,
        None,
    ),
    ("single", f'{VALID_ITEM_JSON}],"x":[1', "malformed", None, None),
    ("single", make_item(memo=float("nan")), "malformed", None, None),
    ("single", make_item(amount=float("inf")), "malformed", None, None),
    ("single", f'{VALID_ITEM_JSON[:-1]}, "amount": 0}}', "bad_amount", 1, 1),
    (
        "single",
        f'{{"amount": null, "currency": null, "currency": "EUR", {VALID_ITEM_JSON[1:]}',
        "accepted",
        1,
        0,
    ),
    *(
        (
            "batch",
            f'{{"transactions": {overridden}, "transactions": [{VALID_ITEM_JSON}]}}',
            "accepted",
            1,
            0,
        )
        for overridden in ("[]", "5", "[1]", "null", '{"a": 1, "a": 2}')
    ),
    (
        "batch",
        f'{{"transactions": [{VALID_ITEM_JSON}], "transactions": 5}}',
        "malformed",
        None,
        None,
    ),
    (
        "single",
        f'{{"amount": [], "\\u0061mount": 0, {VALID_ITEM_JSON[1:]}',
        "accepted",
        1,
        0,
    ),
    *(
        ("single", VALID_ITEM_JSON.replace("25", text), "accepted", 1, 0)
        for text in ("1" + "0" * 60, "1e-300", "0.1" + "0" * 50)
    ),
    ("single", VALID_ITEM_JSON.replace("25", "1e999"), "bad_amount", 1, 1),
    *(
        ("single", make_item(timestamp=f"{date}T12:00:00"), "bad_timestamp", 1, 1)
        for date in (
            "2024-W53-1",
            "2024-W00-7",
            "2024-W18-8",
            "2024-W183",
            "2024-W18",
            "2023-366",
            "2024-000",
        )
    ),
    *(
        ("single", make_item(timestamp=tz_aware_ts), "bad_timestamp", 1, 1)
        for tz_aware_ts in (
            "2024-05-01T10:00:00Z",
            "20240501T100000+01",
            "2024-05-01T10:00-05:00",
        )
    ),
    (
        "batch",
        [
            make_item(timestamp="soon"),
            make_item(),
            make_item(amount=0),
            make_item_without("merchant"),
        ],
        "missing_field",
        4,
        3,
    ),
]


def test_validation(spark):
    requests = [
        make_request(request_id, body, endpoint)
        for request_id, (endpoint, body, *_) in enumerate(VALIDATION_CASES)
    ]
    validated_df = validate(
        make_dataframe(spark, requests + requests[:3], "score_requests")
    )
    actual = index_by("request_id", validated_df.drop("items", "body"))
    for request_id, (_, body, *expected) in enumerate(VALIDATION_CASES):
        assert [
            actual[request_id][name] for name in ("status", "item_count", "bad_items")
        ] == expected, body
    assert get_rejected_requests(validated_df).count() == sum(
        status != "accepted" for _, _, status, *_ in VALIDATION_CASES
    )


def test_malformed_status_matches_strict_parser_on_fuzzed_bodies(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_well_formed(body, endpoint):
        try:
            value = json.loads(body, parse_constant=reject_constant)
            items = [value] if endpoint == "single" else value["transactions"]
        except (ValueError, TypeError, KeyError):
            return False
        return isinstance(items, list) and all(
            isinstance(entry, dict) for entry in items
        )

    rng, requests = random.Random(0), []
    fragments = [
        *"{}[],:\"' \n\\0.-e\x01",
        "NaN",
        "null",
        ',"x":1',
        '],"x":[',
        "}}",
        "/**/",
        ',"complete":true}',
        "",
    ]
    fragments += ['"transactions":5,', ',"transactions":[1]', '"a":[],']
    for request_id in range(6_000):
        endpoint, body = (
            rng.choice(["single", "batch"]),
            '{"a":[1.5,{"b":null}],"c":"d"}',
        )
        first_key = rng.choice(["x", "transactions"])
        body = (
            body
            if endpoint == "single"
            else f'{{"{first_key}":["y",0],"transactions":[{body}]}}'
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice([rng.randrange(len(body)), len(body)])
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.randint(0, 1) :]
            )
        requests.append(make_request(request_id, body, endpoint))
    actual = to_records(
        validate(make_dataframe(spark, requests, "score_requests")).drop("items")
    )
    assert [
        row
        for row in actual
        if (row["status"] == "malformed")
        == is_well_formed(row["body"], row["endpoint"])
    ] == []


def test_parses_iso_timestamps_in_basic_and_extended_format(spark):
    iso_strings = [
        "20240501T120000",
        "2024-05-01T12:00:00,5",
        "20240501 1230",
        "2024-05-01T12",
        "20240501T120159.1234567",
    ]
    rows = to_records(
        conform(
            validate(
                make_dataframe(
                    spark,
                    [make_request(1, [make_item(timestamp=t) for t in iso_strings])],
                    "score_requests",
                )
            )
        )
    )
    assert [row["txn_ts"] for row in rows] == list(
        map(datetime.fromisoformat, iso_strings)
    )


def test_parses_week_and_ordinal_dates_across_year_boundaries(spark):
    timestamps = [
        datetime(year, 1, 1, 9, 5) + timedelta(n)
        for year in range(2014, 2029)
        for n in (*range(-5, 6), 59)
    ]
    formats = ("%G-W%V-%uT%H:%M:%S", "%GW%V%uT%H%M", "%Y-%j %H:%M", "%Y%jT%H%M%S")
    items = [
        make_item(timestamp=ts.strftime(fmt)) for fmt in formats for ts in timestamps
    ]
    rows = to_records(
        conform(
            validate(make_dataframe(spark, [make_request(1, items)], "score_requests"))
        )
    )
    assert [row["txn_ts"] for row in rows] == timestamps * len(formats)


def test_request_body_is_parsed_once(spark, small_dir):
    plan = (
        service.request_conform(spark, small_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("parseJson") == 1 and "from_json" not in plan


def test_defaults_differ_for_absent_and_blank_fields(spark):
    optional_fields = (
        "transaction_id",
        "account_type",
        "category",
        "channel",
        "location",
        "device_id",
        "ip_country",
    )
    items = [
        make_item(),
        make_item(
            **dict.fromkeys(optional_fields),
            amount_gbp=None,
            is_foreign=None,
            currency="USD",
        ),
        make_item(**dict.fromkeys(optional_fields, ""), amount_gbp=0, currency=""),
        make_item(
            **dict.fromkeys(optional_fields, " x "),
            amount="2.5e1",
            amount_gbp=19.75,
            is_foreign=True,
        ),
    ]
    rows = to_records(
        conform(
            validate(make_dataframe(spark, [make_request(1, items)], "score_requests"))
        ).orderBy("item_index")
    )
    assert [
        [
            row[name]
            for name in (*optional_fields, "currency", "amount_gbp", "is_foreign")
        ]
        for row in rows
    ] == [
        [
            "TXN-API-000000",
            "medium_spender",
            "Online Shopping",
            "mobile_app",
            "London",
            "DEV-ABCD1234",
            "GB",
            "GBP",
            25,
            False,
        ],
        [
            "TXN-API-000001",
            "medium_spender",
            "Other",
            "web",
            "Unknown",
            "N/A",
            "GB",
            "USD",
            25,
            False,
        ],
        [
            "TXN-API-000002",
            "medium_spender",
            "Other",
            "web",
            "Unknown",
            "N/A",
            "GB",
            "",
            25,
            False,
        ],
        [*[" x "] * 7, "GBP", 19.75, True],
    ]


def test_missing_gbp_amount_is_derived_from_fx_rates(spark, tmp_path):
    items = [
        make_item(currency="EUR", amount=0.05),
        make_item(currency="EUR", amount_gbp=7),
        make_item(currency="XXX"),
    ]
    requests = [
        make_request(
            1,
            [
                *items,
                make_item(currency="EUR", amount=1e300),
                make_item(currency="CHF", amount=10.005),
            ],
        )
    ]
    rates = [{"currency": "EUR", "rate": 0.5}, {"currency": "CHF", "rate": 0.8437}]
    data_dir = write_tables(tmp_path, score_requests=requests, fx_rates=rates)
    rows = to_records(
        service.request_conform_converted(spark, data_dir).orderBy("item_index")
    )
    assert [row["amount_gbp"] for row in rows] == [0.02, 7, 25, 5e299, 8.44]


def test_request_parsing_matches_python_reference(spark, medium_dir):
    validation_results = index_by(
        "request_id", service.request_validation(spark, medium_dir)
    )
    expected = []
    for row in query_duckdb(medium_dir, "SELECT DISTINCT * FROM score_requests"):
        result = validation_results.pop(row["request_id"])
        try:
            items = (
                [json.loads(row["body"])]
                if row["endpoint"] == "single"
                else json.loads(row["body"])["transactions"]
            )
        except (TypeError, ValueError, KeyError):
            assert result["status"] == "malformed"
            continue
        try:
            parsed = [
                (
                    datetime.fromisoformat(i["timestamp"]),
                    i["account_id"] + "",
                    i["merchant"] + "",
                    float(i["amount"]),
                )
                for i in items
            ]
            is_valid = 0 < len(items) <= 10_000 and all(
                float(i["amount"]) > 0 and i.get("currency", "") is not None
                for i in items
            )
        except (TypeError, ValueError, KeyError):
            is_valid = False
        assert (result["status"] == "accepted", result["item_count"]) == (
            is_valid,
            len(items),
        )
        if is_valid:
            expected += [
                (row["request_id"], index, *values)
                for index, values in enumerate(parsed)
            ]
    columns = ("request_id", "item_index", "txn_ts", "account_id", "merchant", "amount")
    assert not validation_results
    assert_same_rows(
        service.request_conform(spark, medium_dir).select(*columns),
        [dict(zip(columns, row)) for row in expected],
    )


def random_items(count):
    rng = random.Random(count)
    return [
        make_item(
            timestamp=(START + timedelta(minutes=rng.randrange(5_000))).isoformat(),
            account_id=rng.choice(["ACC00000008", "ACC00000011", "STRANGER"]),
            merchant=rng.choice("ABC"),
            category=rng.choice(["Fares", "Cash"]),
            amount=rng.randrange(1, 1_500_000) / 100,
            device_id=rng.choice(["DEV-1", "DEV-1", "UNKNOWN-DEVICE"]),
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def validated(spark):
    requests = [
        make_request(count, random_items(count)) for count in (1, 2, 7, 30, 500)
    ]
    requests += [
        make_request(0, random_items(1)[0], "single"),
        make_request(-1, "broken"),
        make_request(-2, [make_item(amount=1e300), make_item()]),
    ]
    return validate(make_dataframe(spark, requests, "score_requests"))


def statistical_score(model, rows, feature_matrix):
    fences = index_by("account_id", model.fences)
    lo, hi = (
        np.array([fences.get(row["account_id"], {}).get(bound, np.nan) for row in rows])
        for bound in ("lo", "hi")
    )
    amounts = np.array([row["amount_gbp"] for row in rows])
    fence_scores = np.nan_to_num(
        np.maximum(amounts - hi, lo - amounts) / (hi - lo + 1e-9)
    ).clip(0, 1)
    return 0.1 * fence_scores + 0.1 * np.minimum(np.abs(feature_matrix[:, 9]) / 10, 1)


def compute_isolated_request_features(items_df, request_id, base_dir):
    """Return a request's items and the batch features for a ledger containing only those items."""
    rows = to_records(
        items_df.where(f"request_id = {request_id}").orderBy("item_index")
    )
    return (
        rows,
        brute_force.feature_matrix(
            write_tables(base_dir / str(request_id), bank_transactions=rows)
        )[1],
    )


def get_request_scores(scored_rows, request_id):
    return [
        row["ensemble_score"]
        for row in sorted(scored_rows, key=lambda row: row["item_index"])
        if row["request_id"] == request_id
    ]
