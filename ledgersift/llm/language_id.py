"""Compression-based language identification using per-language Zstandard dictionaries.

Each language has a raw-content dictionary of its most frequent words, with the most frequent last, where
back-references are cheapest. A text is compressed with every dictionary, and the smallest output determines the
language. Texts are compressed in short blocks so that the dictionary has the same influence throughout a long
text. Classification does not require a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, named
from ledgersift.llm.rows import VALID_TEXT, add_columns
from ledgersift.llm.sampling import bounded_sample

UNDETERMINED = "und"
OUTPUT_FIELDS = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
BLOCK_BYTES = 4_096
# Digits and ASCII punctuation carry little language signal and are dropped; whitespace is normalised to spaces.
NEUTRAL_BYTES = (string.digits + string.punctuation).encode()
WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


def fit_dictionaries(
    docs: DataFrame, sample_docs: int = 2_000, dictionary_bytes: int = 1 << 16
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from up to ``sample_docs`` distinct, untruncated texts.

    Rows with a null language or no letters are ignored. Words are ranked by document frequency, so repetitive
    texts get no extra weight. Inputs with more than 1,000 languages are rejected.
    """
    labelled_df = docs.select(*named(lang="STRING(lang)", text=VALID_TEXT))
    sample_df = bounded_sample(
        labelled_df.where(r"lang IS NOT NULL AND text RLIKE r'\p{L}'"),
        sample_docs,
        per="lang",
    )
    words_expr = r"explode(array_distinct(regexp_extract_all(lower(text), r'[\p{L}\p{M}]{1,24}', 0))) AS word"
    doc_freq_df = (
        sample_df.repartition("text")
        .selectExpr("lang", words_expr)
        .groupBy("lang", "word")
        .count()
    )
    running_bytes_expr = "sum(octet_length(word) + 1) OVER (PARTITION BY lang ORDER BY count DESC, xxhash64(word), word)"
    top_words_df = derive(doc_freq_df, filled=running_bytes_expr).where(
        f"filled <= {dictionary_bytes}"
    )
    content_expr = (
        "array_join(sort_array(collect_list(struct(filled, word)), false).word, ' ')"
    )
    return {
        lang: f" {words} ".encode()
        for lang, words in top_words_df.groupBy("lang")
        .agg(*named(words=content_expr))
        .collect()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on ``text``.

    The score is the relative margin between the smallest and second-smallest compressed sizes. With a single
    language, the baseline is the compressed size without a dictionary. Rows scoring below ``min_margin`` are
    flagged as rejected but keep their prediction. Ties are broken by language name.

    Null texts, texts with no letters, and all texts when ``dictionaries`` is empty are labelled ``und``, scored 0
    and rejected. Duplicate rows get identical results, and empty input produces empty output.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    return add_columns(
        docs,
        OUTPUT_FIELDS,
        lambda: LanguageClassifier(broadcast_dicts.value, min_margin),
        VALID_TEXT,
    )


class LanguageClassifier:
    """Batch language classifier whose compressors are initialised once per task."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self.compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self.plain = _build_compressor(b"")
        self.min_margin = min_margin

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        lowercase_texts = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        predictions = [
            (
                self.judge(text)
                if has_letter and self.compressors
                else (UNDETERMINED, 0.0, True)
            )
            for text, has_letter in zip(lowercase_texts, letter_mask)
        ]
        return [pa.array(column) for column in zip(*predictions)]

    def judge(self, text: bytes) -> tuple[str, float, bool]:
        text = b" " + text.translate(WHITESPACE_TABLE, NEUTRAL_BYTES) + b" "
        blocks = [
            text[offset : offset + BLOCK_BYTES]
            for offset in range(0, len(text), BLOCK_BYTES)
        ]

        def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, blocks)))

        (best_size, lang), *others = sorted(
            (get_compressed_size(compressor), lang)
            for lang, compressor in self.compressors.items()
        )
        margin = max(
            1
            - best_size / (others[0][0] if others else get_compressed_size(self.plain)),
            0.0,
        )
        return lang, margin, margin < self.min_margin


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``content`` as its dictionary.

    Uses minimal frame headers and lazy matching, since overhead and missed matches distort the margin on short texts.
    """
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=(len(content) + BLOCK_BYTES).bit_length(),
        hash_log=16,
        chain_log=16,
        search_log=4,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
