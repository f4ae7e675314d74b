"""Detect licences in text using the Dice coefficient over word bigrams.

A licence is usually a small part of a document, so each template T is compared with passages P, which may span the
whole text. Dice(P, T) = 2 |P & T| / (|P| + |T|) reaches a threshold t only if |P| and |P & T| are at least
|T| t / (2 - t), and |P| is at most |T| (2 - t) / t. These size bounds prune most templates for a document up
front, and most passages for the remaining templates. Scanning does not require a shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.llm.license_templates import STANDARD_TEMPLATES, Template
from ledgersift.llm.rows import VALID_TEXT, add_columns
from ledgersift.llm.words import offsets

WORD_PATTERN = re.compile(r"[^\W_]+")
# Map spelling variants to a canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
}
OUTPUT_FIELDS = {
    "license": "string",
    "dice": "double",
    "license_matches": "array<struct<license: string, dice: double, start: int, end: int>>",
}
MATCH_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)
MAX_TEMPLATE_CHARS = 1 << 24
ROUNDING_TOLERANCE = 1e-9


class TemplateProfile(NamedTuple):
    """A template's bigrams, with its minimum overlap (``fewest``) and maximum passage length (``longest``) in bigrams."""

    fewest: int
    longest: int
    license: str
    bigrams: frozenset[tuple[str, str]]


class PassageMatch(NamedTuple):
    """A match spanning words ``first`` to ``last`` inclusive. ``evidence`` is the shared minus unshared bigram count."""

    evidence: int
    dice: float
    license: str
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Add ``license_matches``, ranked best first, and the top match's ``license`` and ``dice``.

    Each match contains the licence, its Dice coefficient and a half-open code point range. Overlaps are resolved by
    keeping the match with the higher evidence score, so a full text takes precedence over a notice it contains.
    Ties are broken by Dice coefficient, licence name, then position. Case, punctuation and whitespace are ignored.

    Texts with no match, including null and empty texts, get an empty list and nulls. Each row is scanned
    independently, without deduplication or truncation. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates are sent to every task, and may hold {MAX_TEMPLATE_CHARS} characters"
        )
    broadcast_templates = docs.sparkSession.sparkContext.broadcast(
        [tuple(template) for template in templates]
    )
    return add_columns(
        docs,
        OUTPUT_FIELDS,
        lambda: LicenseScanner(broadcast_templates.value, threshold),
        VALID_TEXT,
    )


def normalised_words(text: str) -> list[str]:
    # Dotted capital I is the only character whose length changes when lowercased, which would shift word boundaries.
    words = WORD_PATTERN.findall(text.replace("İ", "I").lower())
    return list(map(SPELLING_VARIANTS.get, words, words))


class LicenseScanner:
    """Licence matcher whose template profiles are built once per task and sorted by ascending size."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        ratio, profiles = threshold / (2 - threshold), []
        for license_id, text in templates:
            words = normalised_words(text)
            if bigrams := frozenset(pairwise(words)):
                bounds = math.ceil(
                    len(bigrams) * ratio - ROUNDING_TOLERANCE
                ), math.floor((len(words) - 1) / ratio + ROUNDING_TOLERANCE)
                profiles.append(TemplateProfile(*bounds, license_id, bigrams))
        self.profiles = sorted(profiles, key=lambda profile: profile.fewest)
        self.known = frozenset().union(*(profile.bigrams for profile in profiles))
        self.threshold = threshold

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        match_lists = [self.matches(text) for text in texts.fill_null("").to_pylist()]
        license_ids, scores = zip(
            *(matches[0][:2] if matches else (None, None) for matches in match_lists)
        )
        return [
            pa.array(license_ids, pa.string()),
            pa.array(scores, pa.float64()),
            pa.array(match_lists, MATCH_LIST_TYPE),
        ]

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        words = normalised_words(text)
        shared_bigrams = self.known.intersection(pairwise(words))
        eligible_profiles = self.profiles[
            : bisect_right(
                self.profiles, len(shared_bigrams), key=lambda profile: profile.fewest
            )
        ]
        candidates = [
            profile
            for profile in eligible_profiles
            if len(profile.bigrams & shared_bigrams) >= profile.fewest
        ]
        if not candidates:
            return []

        bigrams = list(pairwise(words))
        last_seen = {}
        prev_occurrence = np.empty(len(words) - 1, np.int64)
        for i, bigram in enumerate(bigrams):
            prev_occurrence[i], last_seen[bigram] = last_seen.get(bigram, -1), i
        passages = [
            passage
            for profile in candidates
            for passage in self._passages(bigrams, prev_occurrence, profile)
        ]
        passages.sort(
            key=lambda passage: (
                -passage.evidence,
                -passage.dice,
                passage.license,
                passage.first,
            )
        )
        spans = [word.span() for word in WORD_PATTERN.finditer(text)]
        is_covered = np.zeros(len(words), bool)
        selected = []
        for _, dice, license_id, first, last in passages:
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                selected.append((license_id, dice, spans[first][0], spans[last][1]))
        return selected

    def _passages(
        self,
        bigrams: list[tuple[str, str]],
        prev_occurrence: np.ndarray,
        profile: TemplateProfile,
    ) -> Iterator[PassageMatch]:
        """Yield the highest-scoring passage starting at each matching bigram, if it meets the threshold."""
        is_hit = np.fromiter(
            map(profile.bigrams.__contains__, bigrams), bool, len(bigrams)
        )
        starts = np.flatnonzero(is_hit)
        hit_prefix_sums = offsets(is_hit)
        window_hits = (
            hit_prefix_sums.take(starts + profile.longest, mode="clip")
            - hit_prefix_sums[starts]
        )
        for start in starts[window_hits >= profile.fewest].tolist():
            is_first_occurrence = (
                prev_occurrence[start : start + profile.longest] < start
            )
            total_sizes = np.cumsum(is_first_occurrence) + len(profile.bigrams)
            overlaps = np.cumsum(
                is_first_occurrence & is_hit[start : start + profile.longest]
            )
            best_idx = int(np.argmax(overlaps / total_sizes))
            if (
                dice := float(2 * overlaps[best_idx] / total_sizes[best_idx])
            ) >= self.threshold:
                yield PassageMatch(
                    int(3 * overlaps[best_idx] - total_sizes[best_idx]),
                    dice,
                    profile.license,
                    start,
                    start + best_idx + 1,
                )
