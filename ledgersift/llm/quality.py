"""Rule-based quality filters for documents and their hosts, using only built-in DataFrame functions.

Each document is checked against heuristic rules (based on Rae et al., 2021). Failures are aggregated by host,
and each host's failure rate is shrunk towards the mean across hosts using a fitted beta prior. This avoids
blocking a small host for a few failures, while a host that mostly fails has even its passing documents rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, double, named
from ledgersift.llm.rows import unwrap, wrap
from ledgersift.operators.lookup import lookup
from ledgersift.sources.scratch import materialise

WINDOW_WORDS = 8
METRIC_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals", "n_echo_words"),
)
# Each rule is a SQL predicate that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "stutter": "2 * n_echo_words > n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
}
# Bounds on the prior's strength (its effective sample size, in documents).
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1_000.0

_NOT_SPACE = r"[^\x20\x09-\x0D]"


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for ``text``, all 0 if it is null or empty. Words are split on ASCII whitespace.

    ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` counts non-blank lines that duplicate an earlier line;
    ``n_repeat_words`` counts words covered by any 8-gram that occurs more than once; and ``n_echo_words`` counts
    words equal to the previous word. Text is never truncated, and empty input returns no rows.
    """
    split_df = wrap(docs, text="coalesce(STRING(text), '')").selectExpr(
        "*",
        # Use a generator so the arrays are computed once, regardless of how many metrics reference them.
        f"""inline_outer(array(struct(
            regexp_extract_all(text, r'{_NOT_SPACE}+', 0) AS words,
            filter(split(text, '\\n'), line -> line RLIKE r'{_NOT_SPACE}') AS lines
        )))""",
    )
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql("words"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_echo_words": "size(filter(words, (word, n) -> word = get(words, n - 1)))",
    }
    return unwrap(
        split_df, **{name: f"BIGINT({metrics[name]})" for name in METRIC_COLUMNS}
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Add ``failed_rules``, ``host_failure_rate``, ``host_blocked`` and ``kept`` to the ``add_text_metrics`` output.

    ``host`` is a SQL expression, such as ``parse_url(url, 'HOST')``. A document is kept if it passes all rules and
    its host's smoothed failure rate is at most ``max_failure_rate``. With a null host, the rate is null and only
    the rules apply. Duplicate rows are counted separately. Rows are materialised once, so drop unused columns first.
    """
    failures_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    temp_columns = {
        "host": host,
        "failed_rules": f"array_compact(array({failures_sql}))",
    }
    rows = materialise(
        wrap(metrics_df, **temp_columns, serial="monotonically_increasing_id()"),
        "measured",
    )
    aggregations = named(n="count(*)", failures="count_if(size(failed_rules) > 0)")
    host_stats = materialise(
        rows.where("host IS NOT NULL").groupBy("host").agg(*aggregations), "hosts"
    )
    prior = fit_beta_prior(host_stats)
    smoothed_rate = f"(failures + {double(prior.mean * prior.strength)}) / (n + {double(prior.strength)})"
    is_blocked = f"({smoothed_rate} > {double(max_failure_rate)}) IS TRUE"
    return unwrap(
        lookup(rows, host_stats, ["host"], ["serial"]),
        failed_rules="failed_rules",
        host_failure_rate=smoothed_rate,
        host_blocked=is_blocked,
        kept=f"size(failed_rules) = 0 AND NOT ({is_blocked})",
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit the beta-binomial model to ``failures`` out of ``n`` by the method of moments.

    Hosts are weighted equally regardless of size. The overdispersion of the rates determines the strength.
    Falls back to a uniform prior if this cannot be estimated (fewer than two hosts, or one document per host).
    """
    mean, variance, mean_inv_n = host_stats.selectExpr(
        "avg(failures / n)", "var_samp(failures / n)", "avg(1 / n)"
    ).first()
    if variance is None or mean_inv_n == 1:
        return BetaPrior(0.5, WEAKEST_PRIOR)
    correlation = (
        (variance / (mean * (1 - mean)) - mean_inv_n) / (1 - mean_inv_n)
        if 0 < mean < 1
        else 0
    )
    strength = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name``, evaluating it once even if ``body`` reads it inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_word_count_sql(words: str) -> str:
    """Build SQL that counts words covered by duplicate n-grams, found by comparing adjacent sorted 64-bit hashes."""
    ngram_count = f"size({words}) - {WINDOW_WORDS - 1}"
    ngrams = f"arrays_zip({', '.join(f'slice({words}, {n + 1}, {ngram_count})' for n in range(WINDOW_WORDS))})"
    by_hash = "sort_array(transform(hashes, (code, start) -> named_struct('code', code, 'start', start)))"
    duplicate_starts = "filter(sorted, (w, n) -> w.code IN (get(sorted, n - 1).code, get(sorted, n + 1).code)).start"
    span_lengths = f"transform(starts, (start, n) -> least(get(starts, n + 1) - start, {WINDOW_WORDS}))"
    n_covered = _let(
        "sorted",
        by_hash,
        _let(
            "starts",
            f"sort_array({duplicate_starts})",
            f"aggregate({span_lengths}, 0, (a, b) -> a + b)",
        ),
    )
    n_repeated = f"IF(size(array_distinct(hashes)) = size(hashes), 0, {n_covered})"
    return f"IF({ngram_count} < 2, 0, {_let('hashes', f'transform({ngrams}, w -> xxhash64(w))', n_repeated)})"
