"""Jobs that process logged scoring service requests."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.columns import derive
from ledgersift.plans.workspace import ledger_registry, output_path
from ledgersift.service.requests import (
    IS_ACCEPTED,
    conform,
    get_rejected_requests,
    validate,
)
from ledgersift.service.responses import build_envelopes, write_responses
from ledgersift.service.scoring import score_as_batches
from ledgersift.session import run_in_parallel
from ledgersift.sources.scratch import (
    ZSTD_OPTIONS,
    materialise_with_cleanup,
    materialise,
    scratch_scope,
    store,
)
from ledgersift.sources.tables import read_table

_RESULT_SUMMARY_FIELDS = (
    "item_index",
    "transaction_id",
    "ensemble_score",
    "is_anomaly",
    "risk_level",
    "alert_reason",
)


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(read_table(spark, data_dir, "score_requests"))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted requests, quarantine rejected ones and return each request's validation status."""
    validated_df = materialise(
        _read_validated_requests(spark, data_dir).drop("items"), "requests"
    )
    run_in_parallel(
        spark,
        lambda: store(
            validated_df.where(IS_ACCEPTED),
            output_path(spark, data_dir, "accepted_requests"),
        ),
        lambda: store(
            get_rejected_requests(validated_df),
            output_path(spark, data_dir, "refused_requests"),
        ),
    )
    return validated_df.select("request_id", "status", "item_count", "bad_items")


def request_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of accepted requests as typed transactions."""
    return conform(_read_validated_requests(spark, data_dir))


def request_conform_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted items as typed transactions, filling missing GBP amounts at the FX rate instead of 1:1."""
    return conform(
        _read_validated_requests(spark, data_dir),
        read_table(spark, data_dir, "fx_rates"),
    )


def request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted request as an independent batch with the saved model and write the results."""
    model = ledger_registry(spark, data_dir).load()
    with scratch_scope(spark):
        items_df = materialise(
            conform(_read_validated_requests(spark, data_dir)), "items", ZSTD_OPTIONS
        )
        return store(
            score_as_batches(items_df, model),
            output_path(spark, data_dir, "scored_requests"),
            **ZSTD_OPTIONS,
        )


def request_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON response per request and return its totals and main result fields."""
    model = ledger_registry(spark, data_dir).load()
    start_time = time.perf_counter()

    def build_responses() -> DataFrame:
        validated_df = materialise(
            _read_validated_requests(spark, data_dir).drop("body"),
            "requests",
            ZSTD_OPTIONS,
        )
        return build_envelopes(
            validated_df, score_as_batches(conform(validated_df), model)
        )

    responses_df = materialise_with_cleanup(
        spark, "responses", build_responses, ZSTD_OPTIONS
    )
    write_responses(
        responses_df,
        output_path(spark, data_dir, "responses"),
        1000 * (time.perf_counter() - start_time),
    )
    fields = ", ".join(f"result.{name} AS {name}" for name in _RESULT_SUMMARY_FIELDS)
    return derive(
        responses_df, results=f"transform(results, result -> struct({fields}))"
    ).drop("endpoint")
