"""Alert volume and classification metrics at each candidate threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.evaluation.flags import RATIOS
from ledgersift.functions.columns import derive, double, flag, named, require_columns
from ledgersift.functions.money import ordinary_pence, oversized_pounds, pence_to_pounds

THRESHOLDS_PCT = range(5, 100, 5)


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Return one row per threshold from 5% to 95%. ``is_best`` marks the highest F1; ties go to the higher threshold.

    To avoid duplicating rows per threshold, each row is bucketed once by the number of thresholds it
    meets. Only the per-account aggregates are then rolled up to those thresholds.
    """
    require_columns(scored_df, "score", "true_label")
    thresholds_met = " + ".join(
        flag(f"score >= {double(pct / 100)}") for pct in THRESHOLDS_PCT
    )
    value_exprs = {
        "n": "1",
        "pos": flag("true_label = 1"),
        "neg": flag("true_label = 0"),
    }
    value_exprs |= {"pence": ordinary_pence(), "huge": oversized_pounds()}
    sum_exprs = {name: f"sum({name})" for name in value_exprs}
    account_totals_df = scored_df.groupBy(
        "account_id", *named(reached=thresholds_met)
    ).agg(*named(**{name: f"sum({expr})" for name, expr in value_exprs.items()}))
    is_account_max = "account_id IS NOT NULL AND reached = max(reached) OVER (PARTITION BY account_id)"
    marked_df = derive(account_totals_df, accounts=flag(is_account_max))
    bucket_totals_df = marked_df.groupBy("reached").agg(
        *named(accounts="sum(accounts)", **sum_exprs)
    )

    def sum_at_threshold(column: str, step: str = "step", zero: str = "0L") -> str:
        return f"aggregate(levels, {zero}, (total, level) -> total + IF(level.reached > {step}, level.{column}, 0))"

    counts_df = (
        bucket_totals_df.agg(*named(levels="collect_list(struct(*))"))
        .selectExpr(
            "levels",
            f"posexplode(array{tuple(THRESHOLDS_PCT)}) AS (step, threshold_pct)",
        )
        .select(
            "threshold_pct",
            *named(
                flagged=sum_at_threshold("n"),
                accounts_flagged=sum_at_threshold("accounts"),
            ),
            *named(
                flagged_gbp=f"{pence_to_pounds(sum_at_threshold('pence'))} + {sum_at_threshold('huge', zero='0D')}"
            ),
            *named(
                true_positives=sum_at_threshold("pos"),
                false_positives=sum_at_threshold("neg"),
            ),
            *named(
                false_negatives=f"{sum_at_threshold('pos', step='-1')} - {sum_at_threshold('pos')}"
            ),
        )
    )
    metrics_df = derive(counts_df, **RATIOS).drop(
        "true_positives", "false_positives", "false_negatives"
    )
    return derive(
        metrics_df,
        is_best="row_number() OVER (ORDER BY f1_score DESC, threshold_pct DESC) = 1",
    )
