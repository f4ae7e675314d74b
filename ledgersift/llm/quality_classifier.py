"""Interpretable quality classifier based on an additive model over simple text statistics.

Training extracts features from only a bounded sample of the labelled documents. Scoring needs no shuffle: each
task extracts features from its texts and sums one lookup table value per model term.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ledgersift.functions.columns import named
from ledgersift.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
    sigmoid,
)
from ledgersift.llm.rows import VALID_TEXT, add_columns
from ledgersift.llm.sampling import bounded_sample
from ledgersift.llm.words import extend, run_starts, split_words
from ledgersift.operators.lookup import lookup
from ledgersift.sources.scratch import materialise, scratch_scope

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "spaces": string.whitespace.encode(),
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    *(
        "compressed_size",
        "duplicate_lines",
        "line_length",
        "n_words",
        "word_length",
        "short_words",
        "long_words",
    ),
    *("distinct_words", "commonest_word", "echo_words", "repeated_trigrams"),
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 12


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit the model on at most ``sample_rows`` rows of ``labels``, joined to ``docs`` on ``doc_id``.

    Rows with a null id or a label other than 0 or 1 are dropped. Examples are deduplicated by id and label.
    With only one class, all scores tend towards that class; with no labels, all scores are 0.5.
    """
    typed_labels = labels.select(
        *named(doc_id="BIGINT(doc_id)", label=f"DOUBLE({label})")
    )
    texts = docs.select(*named(doc_id="BIGINT(doc_id)", text=VALID_TEXT))

    def extract_features(chunk: pa.Array) -> list[pa.Array]:
        return [pa.array(list(extract_text_features(chunk)))]

    with scratch_scope(docs.sparkSession):
        sample = bounded_sample(
            typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)"), sample_rows
        )
        labels_by_id = materialise(
            sample.groupBy("doc_id").agg(*named(labels="collect_list(label)")), "labels"
        )
        labelled = lookup(texts, labels_by_id, ["doc_id"], ["text"]).where(
            "labels IS NOT NULL"
        )
        features_df = add_columns(
            labelled, {"features": "array<double>"}, lambda: extract_features, "text"
        )
        examples = features_df.selectExpr(
            "doc_id", "features", "explode(labels) AS label"
        ).groupBy("doc_id", "label")
        return fit_additive_model(
            materialise(examples.agg(*named(features="min(features)")), "examples"),
            boosting,
        )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1), ``predicted`` (1 if ``score >= threshold``) and ``main_flaw``.

    For rejected texts, ``main_flaw`` names the term that lowers the score most. Only ``text`` is read, and it is
    never truncated. Null text is scored as empty. Duplicate rows get the same result, and empty input returns no rows.
    """
    fields = {"score": "double", "predicted": "int", "main_flaw": "string"}
    return add_columns(
        docs,
        fields,
        lambda: partial(_score_texts, model=model, threshold=threshold),
        VALID_TEXT,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All except counts and lengths are ratios, with 0/0 treated as 0."""
    features = _extract_byte_features(
        texts.fill_null("").cast(pa.binary()).to_pylist()
    ) | _extract_word_features(texts)
    return np.column_stack([features[name] for name in FEATURES])


def _score_texts(
    texts: pa.Array, model: AdditiveModel, threshold: float
) -> list[pa.Array]:
    contributions = model.contributions(extract_text_features(texts))
    scores = sigmoid(sum(contributions))
    names = pa.array(
        [
            " and ".join(FEATURES[feature] for feature in term) or None
            for term in model.tables
        ],
        pa.utf8(),
    )
    worst_terms = pa.array(contributions.argmin(axis=0), mask=scores >= threshold)
    return [
        pa.array(scores),
        pa.array((scores >= threshold).astype(np.int32)),
        names.take(worst_terms),
    ]


def _extract_byte_features(texts: list[bytes]) -> dict[str, np.ndarray]:
    class_masks = np.array(
        [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
        float,
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    counts = []
    for text in texts:
        lines = list(filter(bytes.strip, text.split(b"\n")))
        class_counts = class_masks @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        counts.append(
            [
                len(text),
                len(lines),
                len(set(lines)),
                min(len(compress(text)), len(text)),
                *class_counts,
            ]
        )
    size, lines, distinct_lines, compressed_size, *class_counts = np.transpose(counts)
    return {
        **{
            name: _safe_ratio(count, size)
            for name, count in zip(_BYTE_CLASSES, class_counts)
        },
        "compressed_size": _safe_ratio(compressed_size, size),
        "duplicate_lines": _safe_ratio(lines - distinct_lines, lines),
        "line_length": _safe_ratio(size, lines),
    }


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    n_words = np.diff(words.starts)
    codes = words.codes.astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[codes]

    def average_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return _safe_ratio(np.bincount(indices, weights, len(texts)), n_words)

    symbols = text_indices << 32 | codes
    distinct_symbols, counts = np.unique(symbols, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_symbols >> 32, counts)
    unsigned = symbols.view(np.uint64)
    trigrams = extend(extend(unsigned[:-2], unsigned[1:-1]), unsigned[2:])
    trigram_order = np.argsort(trigrams)
    return {
        "n_words": n_words,
        "word_length": average_per_word(text_indices, lengths),
        "short_words": average_per_word(text_indices, lengths <= SHORT_WORD_BYTES),
        "long_words": average_per_word(text_indices, lengths >= LONG_WORD_BYTES),
        "distinct_words": average_per_word(distinct_symbols >> 32),
        "commonest_word": _safe_ratio(top_word_counts, n_words),
        "echo_words": average_per_word(text_indices, ~run_starts(symbols)),
        "repeated_trigrams": average_per_word(
            text_indices[trigram_order], ~run_starts(trigrams[trigram_order])
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
