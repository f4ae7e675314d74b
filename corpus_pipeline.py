"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of their names. Texts are evaluated without truncation, and an
empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.columns import derive, existing_columns
from ledgersift.llm.jaccard_join import drop_near_duplicates
from ledgersift.llm.jobs import packing_manifest, read_documents
from ledgersift.llm.language_id import fit_dictionaries, identify_language
from ledgersift.llm.quality import apply_quality_rules, add_text_metrics
from ledgersift.llm.rows import unwrap, wrap
from ledgersift.llm.sentence_spans import remove_repeated_spans
from ledgersift.sources.scratch import materialise_with_cleanup


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confident language match, and those whose text is missing or has no letters.

    Language dictionaries are fitted on rows that have a ``lang`` and at least one letter; a non-empty corpus with
    no such rows raises ``ValueError``. A document's own label is not used to classify it and is left unchanged.
    A tie between languages is not a confident match. Duplicate rows get the same result.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries and not docs.isEmpty():
        raise ValueError(
            "no document has both a lang and a letter, so no language can be learned"
        )
    return unwrap(
        identify_language(wrap(docs, text="text"), dictionaries).where("NOT rejected")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from sources where most fail.

    Null and empty texts fail. Documents without a source are only checked against the per-document rules.
    Duplicate rows are counted individually and get the same result.
    """
    metrics_df = add_text_metrics(wrap(docs, text="text", source="source"))
    return unwrap(apply_quality_rules(metrics_df.drop("text")).where("kept"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Duplicate rows are reduced to one. Documents with no id or no words, such as null and empty texts, never match.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove sentence spans that occurred earlier, and drop documents that become blank as a result.

    ``n_chars`` is updated when the text changes. Null and empty texts pass through unchanged, and duplicate rows
    get the same result.
    """
    deduplicated = remove_repeated_spans(wrap(docs, doc_id="doc_id", text="text"))
    remaining = deduplicated.where(r"n_removed_chars = 0 OR text RLIKE r'(?U)\S'")
    updated = remaining.original.withField("text", remaining.text)
    if existing_columns(docs, "n_chars"):
        remaining = derive(
            remaining, n_chars="IF(n_removed_chars = 0, original.n_chars, length(text))"
        )
        updated = updated.withField("n_chars", remaining.n_chars)
    return unwrap(remaining.select(updated.alias("original")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows into sequences. A null or empty text contributes only its end token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise_with_cleanup(
            spark, name, lambda stage=stage, docs=docs: stage(spark, docs, sf_dir)
        )
    return docs
