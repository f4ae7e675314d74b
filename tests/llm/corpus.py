"""Small test corpora. All texts are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "re", "so", "wi"],
    "bb": ["sch", "ung", "öch", "ber", "keit", "zu", "äg", "pf"],
    "cc": ["да", "ни", "по", "ст", "ов", "же", "ры", "ку"],
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "original",
    "version",
    "node",
    "block",
    "words",
    "host",
    "spans",
    "serial",
    "key",
    "_salt",
    "_slice",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 !!",
    "  Two  spaces\u00a0and\u2003odd ▁marks \x00 é e\u0301 İ ΟΔΟΣ 😀𠜎 <s> <0x41> <|endoftext|> ",
    "句子一。句子二！句子三？",
]


def split_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def random_word(rng, lang="aa"):
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))


def random_prose(seed, n_sentences, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        " ".join(random_word(rng, lang) for _ in range(rng.randint(6, 12))).capitalize()
        + "."
        for _ in range(n_sentences)
    )


def make_documents(spark, rows):
    """Build a DataFrame from (id, text) or (id, text, lang, source) tuples, adding ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(
        [(*row, "aa", "web")[:4] if len(row) == 2 else row for row in rows],
        DOCUMENT_SCHEMA,
    )
    return df.coalesce(3).selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
