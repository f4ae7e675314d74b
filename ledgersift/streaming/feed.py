"""Streaming jobs on the live payment feed. Messages may be out of order, arbitrarily late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.detectors.fences import with_iqr_scores
from ledgersift.features.compliance import DEFAULT_RULES
from ledgersift.functions.columns import derive, flag, named
from ledgersift.functions.money import decimal_pence
from ledgersift.session import run_in_parallel
from ledgersift.sources.feed import (
    IS_VALID,
    MESSAGE,
    VERSION_ORDER,
    invalid_messages,
    newest_versions,
    with_pounds,
)
from ledgersift.sources.scratch import materialise
from ledgersift.streaming.job import Sink, StreamJob

# Each transaction's contribution to its daily totals. Feed amounts are unchecked and may overflow even decimal
# pence. Such amounts are summed separately so that they leave no rounding error in the total once corrected.
_CONTRIBUTION = {
    "transactions": "1",
    "pence": f"coalesce({decimal_pence()}, 0)",
    "oversized": flag(f"{decimal_pence()} IS NULL"),
    "oversized_gbp": f"IF({decimal_pence()} IS NULL, amount_gbp, 0D)",
    "over_10k": flag(DEFAULT_RULES["flag_over_10k"]),
    "round_amounts": flag(DEFAULT_RULES["flag_round_amount"]),
    "foreign_txns": flag(DEFAULT_RULES["flag_foreign_tx"]),
    "night_txns": flag(DEFAULT_RULES["flag_night_tx"]),
}


class FenceAlerts(StreamJob):
    """Emits one alert per valid message whose GBP amount is outside its account's stored IQR fences."""

    columns = {
        "message_id": "bigint",
        "transaction_id": "string",
        "account_id": "string",
        "amount_gbp": "double",
        "lo": "double",
        "hi": "double",
        "score_iqr": "double",
    }

    def __init__(
        self, spark: SparkSession, folder: str, fences: DataFrame, fx_rates: DataFrame
    ):
        super().__init__(spark, folder)
        self._fences, self._rates = fences, fx_rates

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        return {"alerts": Sink(stream_df.dropDuplicates(list(MESSAGE)), self._advance)}

    def written(self) -> DataFrame | None:
        return self.table("alerts").read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        converted_df = with_pounds(batch_df.where(IS_VALID), self._rates)
        alerts_df = with_iqr_scores(
            converted_df, self._fences, row_id=MESSAGE, like=batch_df
        ).where("flag_iqr = 1")
        run_in_parallel(
            self.spark,
            lambda: self.table("alerts").write(
                alerts_df.select(*self.columns), batch_id
            ),
            lambda: self.table("quarantine").write(
                invalid_messages(batch_df), batch_id
            ),
        )


class DailyCompliance(StreamJob):
    """Maintains daily totals over the latest valid version of each transaction.

    A correction adds its own contribution and retracts that of the version it supersedes, which may
    have a different date. Totals are updated incrementally and never fully recomputed.
    """

    columns = {
        "txn_date": "date",
        "transactions": "bigint",
        "total_gbp": "double",
        "over_10k": "bigint",
        "round_amounts": "bigint",
        "foreign_txns": "bigint",
        "night_txns": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str, fx_rates: DataFrame):
        super().__init__(spark, folder)
        self._rates = fx_rates
        self._versions = self.state("versions", ["transaction_id"], unique=True)
        self._totals = self.table("totals", "txn_date")

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        return {"totals": Sink(stream_df, self._advance)}

    def written(self) -> DataFrame | None:
        totals_df = self._totals.read()
        total_expr = "DOUBLE(pence) / 100 + oversized_gbp"
        return (
            None
            if totals_df is None
            else derive(totals_df.where("transactions > 0"), total_gbp=total_expr)
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialise(self._newer_versions(batch_df, batch_id), "changes")
        run_in_parallel(
            self.spark,
            lambda: self._totals.write(
                self._changed_totals(changes_df, batch_id), batch_id
            ),
            lambda: self._versions.write(
                changes_df.select("transaction_id", "version", "adds"), batch_id
            ),
            lambda: self.table("quarantine", *MESSAGE).write(
                invalid_messages(batch_df), batch_id
            ),
        )

    def _newer_versions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new or updated transactions with their current (``adds``) and previous (``added``) contributions."""
        metrics_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in _CONTRIBUTION.items()
        )
        incoming_df = with_pounds(
            newest_versions(batch_df), self._rates, like=batch_df
        ).select(
            "transaction_id",
            *named(
                version=f"struct({', '.join(VERSION_ORDER)})",
                adds=f"struct(DATE(txn_ts) AS txn_date, {metrics_sql})",
            ),
        )
        stored_df = self._versions.fetch(batch_df, before=batch_id)
        if stored_df is None:
            return derive(incoming_df, added="IF(false, adds, NULL)")
        previous_df = stored_df.selectExpr(
            "transaction_id", "version AS stored_version", "adds AS added"
        )
        joined_df = incoming_df.join(previous_df, "transaction_id", "left")
        return joined_df.where("stored_version IS NULL OR version > stored_version")

    def _changed_totals(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        signed_df = changes_df.selectExpr(
            "stack(2, 1, adds, -1, added) AS (sign, figures)"
        ).where("figures IS NOT NULL")
        partials_df = signed_df.selectExpr(
            "figures.txn_date",
            *(f"sign * figures.{name} AS {name}" for name in _CONTRIBUTION),
        )
        if (stored_df := self._totals.read(before=batch_id)) is not None:
            partials_df = partials_df.unionByName(
                stored_df.join(
                    partials_df.select("txn_date").distinct(), "txn_date", "left_semi"
                )
            )
        totals_df = partials_df.groupBy("txn_date").agg(
            *named(**{name: f"sum({name})" for name in _CONTRIBUTION})
        )
        return derive(totals_df, oversized_gbp="IF(oversized > 0, oversized_gbp, 0D)")
