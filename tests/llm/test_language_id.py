import pytest
import zstandard

from ledgersift.llm.language_id import (
    LanguageClassifier,
    fit_dictionaries,
    identify_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents,
    random_prose,
)
from tests.support import to_records


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, random_prose(seed, 10, lang), lang, "web")
        for lang in SYLLABLES
        for seed in range(60)
    ]
    rows += [
        (100, "no label", None, None),
        (101, None, "dd", None),
        (None, "123", "ee", None),
    ]
    return fit_dictionaries(
        make_documents(spark, rows), sample_docs=30, dictionary_bytes=8000
    )


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, dictionaries):
    assert set(dictionaries) == set(SYLLABLES) and all(
        len(content) <= 8001 for content in dictionaries.values()
    )
    rows = [
        (None, random_prose(seed, 1 + seed % 5, lang), "wrong", lang)
        for lang in SYLLABLES
        for seed in range(100, 140)
    ]
    rows += [
        (1, random_prose(200, 9, "bb").upper(), None, "bb"),
        (1, random_prose(0, 100) + random_prose(1, 15_000, "cc"), None, "cc"),
    ]
    predictions = to_records(
        identify_language(
            make_documents(spark, rows).selectExpr("*", "7 AS score"), dictionaries
        )
    )
    assert all(
        row["lang_pred"] == row["source"]
        and 0 < row["score"] < 1
        and not row["rejected"]
        for row in predictions
    )
    assert len(predictions) == len(rows)
    assert_extra_columns_preserved(predictions)


def test_texts_without_letters_are_undetermined_and_unknown_languages_rejected(
    spark, dictionaries
):
    predictions = to_records(
        identify_language(
            make_documents(spark, list(enumerate(EDGE_CASE_TEXTS))), dictionaries
        )
    )
    assert [row["lang_pred"] == "und" for row in predictions] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert all(
        row["rejected"] and row["score"] == 0
        for row in predictions
        if row["lang_pred"] == "und"
    )
    assert predictions[-1]["rejected"]


def test_classifier_rejects_ties_and_supports_a_single_language(dictionaries):
    text = random_prose(300, 5).encode()
    assert LanguageClassifier(dict.fromkeys("zy", dictionaries["aa"]), 0.01).judge(
        text
    ) == ("y", 0, True)
    lang, margin, rejected = LanguageClassifier({"aa": dictionaries["aa"]}, 0.01).judge(
        text
    )
    assert lang == "aa" and margin > 0.01 and not rejected


def test_mixed_texts_get_the_language_with_smallest_compressed_size(dictionaries):
    def compressed_size(text, lang):
        dictionary = zstandard.ZstdCompressionDict(
            dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(
            zstandard.ZstdCompressor(level=6, dict_data=dictionary).compress(text)
        )

    classifier = LanguageClassifier(dictionaries, 0.01)
    languages = list(SYLLABLES)
    for seed in range(300, 360):
        text = f"{random_prose(seed, 5, languages[seed % 3])} {random_prose(seed, 1, languages[seed % 2])[:20]}".lower().encode()
        assert classifier.judge(text)[0] == min(
            languages, key=lambda lang: compressed_size(text, lang)
        )
