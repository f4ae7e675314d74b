"""URL classification using explicit rules, falling back to boosted trees on lexical features.

Everything here uses built-in DataFrame functions. Classification is one projection and two broadcast joins.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import derive, double, named
from ledgersift.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from ledgersift.llm.rows import unwrap, wrap
from ledgersift.llm.sampling import bounded_sample
from ledgersift.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
# Hostname terms that indicate advertising, adult, gambling, drug and fraud sites.
BLOCKLIST_TERMS = (
    *(
        "ads",
        "adserver",
        "adult",
        "bet",
        "bets",
        "betting",
        "casino",
        "escort",
        "gambling",
        "malware",
    ),
    *("payday", "phishing", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"),
)
# Minimum labelled URLs for per-suffix statistics. Also the smoothing weight given to the overall block rate.
MIN_SUFFIX_SUPPORT = 20

_URL = "coalesce(STRING(url), '')"
_URL_PART_TEMPLATE = f"regexp_extract({_URL}, '://([^/?#]*)([^?#]*)[?]?([^#]*)', {{}})"
URL_PARTS = {
    "url": _URL,
    "host": f"translate({_URL_PART_TEMPLATE.format(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')",
    "path": _URL_PART_TEMPLATE.format(2),
    "query": _URL_PART_TEMPLATE.format(3),
}
SUFFIXES = {
    "host_suffix": "left(substring_index(host, '.', -1), 63)",
    "path_suffix": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$'))",
}


def _char_ratio_sql(column: str, char_class: str) -> str:
    return f"regexp_count({column}, '{char_class}') / greatest(length({column}), 1)"


def _entropy_sql(column: str) -> str:
    """Build a SQL expression for Shannon entropy in bits per character."""
    counts = f"transform(array_distinct(split({column}, '')), c -> length({column}) - length(replace({column}, c)))"
    frequencies = f"transform(filter({counts}, n -> n > 0), n -> n / length({column}))"
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"


LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": _char_ratio_sql("url", "[0-9]"),
    "host_digit_ratio": _char_ratio_sql("host", "[0-9]"),
    "entropy": _entropy_sql("url"),
    "host_entropy": _entropy_sql("host"),
    "n_parameters": "regexp_count(query, '[^&;]+')",
    "n_escapes": "regexp_count(url, '%[0-9A-Fa-f]{2}')",
}
FEATURES = (
    *LEXICAL_FEATURES,
    *(f"{suffix}_{metric}" for suffix in SUFFIXES for metric in ("rate", "share")),
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class SuffixStatistics:
    """Block rate and relative frequency of each suffix in the training sample, with one table per suffix type."""

    tables: dict[str, DataFrame]
    overall_rate: float

    @classmethod
    def of(cls, labelled_df: DataFrame) -> SuffixStatistics:
        total, overall_rate = labelled_df.selectExpr(
            "count(*)", "coalesce(avg(INT(blocked)), 0D)"
        ).first()
        tables = {}
        for suffix in SUFFIXES:
            counts_df = labelled_df.groupBy(suffix).agg(
                *named(n="count(*)", blocked="count_if(blocked)")
            )
            stats_df = counts_df.where(f"n >= {MIN_SUFFIX_SUPPORT}").selectExpr(
                suffix,
                f"(blocked + {double(MIN_SUFFIX_SUPPORT * overall_rate)}) / (n + {MIN_SUFFIX_SUPPORT}) AS {suffix}_rate",
                f"n / {max(total, 1)} AS {suffix}_share",
            )
            tables[suffix] = materialise(stats_df.repartition(1), suffix)
        return cls(tables, overall_rate)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the suffix statistics onto ``df``. The tables are bounded by the sample size, so they are broadcast."""
        for suffix, stats_df in self.tables.items():
            defaults = {f"{suffix}_rate": self.overall_rate, f"{suffix}_share": 0.0}
            df = df.join(F.broadcast(stats_df), suffix, "left").fillna(defaults)
        return df


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    trees: BoostedTrees


def label_by_terms(
    pages: DataFrame, terms: Sequence[str] = BLOCKLIST_TERMS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: ``blocked`` is true if a word in the host is in ``terms``.

    The terms are not model features. The trees learn the lexical patterns of these URLs and generalise to others.
    """
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, terms))})(?![a-z])"
    return pages.select(
        "url", F.expr(URL_PARTS["host"]).rlike(pattern).alias("blocked")
    )


def extract_lexical_features(pages: DataFrame) -> DataFrame:
    """Return the components, suffixes and lexical features of ``url`` alongside the wrapped row."""
    return derive(wrap(pages, **URL_PARTS), **SUFFIXES, **LEXICAL_FEATURES)


def fit_url_model(
    labelled_df: DataFrame,
    sample_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train on at most ``sample_rows`` distinct pairs of ``url`` and ``blocked``, dropping pairs that contain a null."""
    pairs_df = labelled_df.selectExpr("url", "BOOLEAN(blocked) AS blocked").dropna()
    features_df = derive(
        extract_lexical_features(bounded_sample(pairs_df, sample_rows)),
        blocked="original.blocked",
    )
    sample_df = materialise(
        features_df.select(*SUFFIXES, *LEXICAL_FEATURES, "blocked"), "url-sample"
    )
    suffix_stats = SuffixStatistics.of(sample_df)
    return UrlModel(
        suffix_stats,
        fit_trees(suffix_stats.attach(sample_df), FEATURES, "blocked", boosting),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    The longest matching rule applies; ties prefer the longer host, then a blocking rule. If no rule matches,
    a URL is blocked when its probability exceeds ``threshold``, so a model trained on no rows allows all.
    A URL that is null or lacks ``://`` has an empty host and path, matches no rule, and is classified by the model.
    Duplicate rows get the same result, and empty input produces empty output.
    The rules compile to a single expression, which is suitable for up to a few hundred rules.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict must be {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )
    scored_df = derive(
        model.suffixes.attach(extract_lexical_features(pages)),
        probability=model.trees.probability_sql(),
    )
    return unwrap(
        scored_df.withColumn("fitting", _match_longest_rule(rules)),
        host="host",
        path="path",
        rule="fitting[0]",
        verdict=f"coalesce(fitting[1], IF(probability > {double(threshold)}, '{BLOCK}', '{ALLOW}'))",
        block_probability="probability",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    match_exprs = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    )
    return F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
