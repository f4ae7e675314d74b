"""Predefined jobs ``(spark, data_dir) -> DataFrame`` over ``documents``, ``labels``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.columns import derive
from ledgersift.llm import merge_dropout, multi_index, packing, quality, url_filter
from ledgersift.llm.jaccard_join import SimilarityParams, similarity_join
from ledgersift.llm.language_id import fit_dictionaries, identify_language
from ledgersift.llm.language_model import score_texts
from ledgersift.llm.licenses import scan_licenses
from ledgersift.llm.quality_classifier import fit_quality_model, score_quality
from ledgersift.llm.sentence_spans import remove_repeated_spans
from ledgersift.llm.url_filter import ALLOW, BLOCK, Rule
from ledgersift.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out(n_folds: int, fold: int = 2) -> str:
    """Return a SQL predicate for the held-out fold. Documents with a null id are always held out."""
    return f"coalesce(crc32(BINARY(STRING(doc_id))) % {n_folds} = {fold}, true)"


def dropout_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise each document with 10% BPE dropout and report whether the pieces decode to the original text."""
    model = merge_dropout.load_piece_model(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded_df = merge_dropout.encode(read_documents(spark, data_dir), model)
    return merge_dropout.decode(encoded_df, model).selectExpr(
        "doc_id",
        "piece_ids",
        "BIGINT(array_size(piece_ids)) AS n_pieces",
        "decoded <=> text AS round_trips",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    return multi_index.find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 100 = 0"), k=10
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that already occur earlier in the corpus from each document."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to trees trained on the crawl's abusive hosts."""
    pages_df = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url"
    )
    model = url_filter.fit_url_model(url_filter.label_by_terms(pages_df))
    return url_filter.classify_urls(pages_df, model, URL_RULES).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    return similarity_join(
        read_documents(spark, data_dir), SimilarityParams(words=3, percent=90)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = derive(read_documents(spark, data_dir), held_out=is_held_out(4))
    predictions_df = identify_language(
        docs, fit_dictionaries(docs.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    chunks_df = packing.tokenise_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    return packing.pack_sequences(
        chunks_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    scores_df = score_texts(
        read_documents(spark, data_dir), is_training=f"NOT {is_held_out(7)}"
    )
    return scores_df.selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
        "pow(10, -score / n_tokens) AS perplexity",
        "pow(10, -leave_one_out_score / n_tokens) AS leave_one_out_perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and mark a document ``kept`` if it and most documents from its source pass the rules."""
    metrics_df = quality.add_text_metrics(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return quality.apply_quality_rules(metrics_df.drop("text")).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{' OR '.join(quality.BASE_RULES.values())} AS base_failed",
        *("kept", "failed_rules", "host_failure_rate", "host_blocked"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on the reviewed labels, holding out a fifth for evaluation."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = is_held_out(5, fold=0)
    labels_df = spark.read.parquet(table_path(data_dir, "labels")).where(
        f"NOT {held_out}"
    )
    scores_df = score_quality(
        docs, fit_quality_model(docs, labels_df), QUALITY_THRESHOLD
    )
    return scores_df.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "predicted", "main_flaw"
    )
