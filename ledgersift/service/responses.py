"""Build and write one response per scoring request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.columns import double, named
from ledgersift.service.requests import IS_ACCEPTED
from ledgersift.service.scoring import RESULT_FIELDS
from ledgersift.sources import files


def build_envelopes(validated_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Aggregate totals and nested results (at most 10,000) per accepted request. Rejected requests get nulls."""
    fields = ", ".join(
        "txn_ts AS timestamp" if name == "txn_ts" else name for name in RESULT_FIELDS
    )
    results_df = scored_df.groupBy("request_id").agg(
        *named(
            total="INT(count(*))",
            anomalies_detected="INT(sum(is_anomaly))",
            anomaly_rate_pct="bround(100 * sum(is_anomaly) / count(*), 2)",
            results=f"sort_array(collect_list(struct(item_index, {fields})))",
        )
    )
    return validated_df.select("request_id", "endpoint", "status").join(
        results_df, "request_id", "left"
    )


def write_responses(responses_df: DataFrame, path: str, processing_ms: float) -> None:
    """Write responses as JSON Lines, each with batch totals and results, a single result, or a rejection reason.

    All requests are scored together, so every response reports the processing time of the whole job.
    """
    batch_fields = ("total", "anomalies_detected", "anomaly_rate_pct", "results")
    output_df = responses_df.select(
        "request_id",
        "status",
        *named(
            reason=f"IF({IS_ACCEPTED}, NULL, status)",
            **{name: f"IF(endpoint = 'single', NULL, {name})" for name in batch_fields},
            result="IF(endpoint = 'single', get(results, 0), NULL)",
            processing_time_ms=double(round(processing_ms, 1)),
        ),
    )
    files.overwrite_writer(output_df, path).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).json(path)
