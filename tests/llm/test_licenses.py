import random
from itertools import combinations, pairwise

import pytest

from ledgersift.llm.license_templates import (
    FULL_TEXTS,
    STANDARD_TEMPLATES,
    read_templates,
)
from ledgersift.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    random_prose,
)
from tests.support import to_records

SCANNER = LicenseScanner(STANDARD_TEMPLATES, 0.9)


def test_identifies_each_reformatted_template_embedded_in_other_text():
    for name, text in STANDARD_TEMPLATES:
        reformatted = (
            text.upper().replace(" LICENSE", " LICENCE").replace("\n", "\n * ")
        )
        assert [
            match[:2]
            for match in SCANNER.matches(
                f"{random_prose(0, 3)} {reformatted} {random_prose(1, 3)}"
            )
        ] == [(name, 1.0)]


def test_small_edits_lower_dice_coefficient_and_large_edits_prevent_match():
    name, text = STANDARD_TEMPLATES[0]
    [(matched_name, dice, _, _)] = SCANNER.matches(
        text.replace("AUTHORS", "MAKERS").replace("free of charge, ", "")
    )
    assert matched_name == name and 0.9 < dice < 1
    assert (
        SCANNER.matches(text[: len(text) // 2])
        == SCANNER.matches("Released under the XYZ License.")
        == []
    )


@pytest.mark.parametrize(
    "name", ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
)
def test_full_text_matches_once_despite_missing_appendix_and_words(name):
    terms = dict(FULL_TEXTS)[name].split("END OF TERMS AND CONDITIONS")[0]
    incomplete_terms = " ".join(
        word for position, word in enumerate(terms.split(), 1) if position % 100
    )
    [(matched_name, dice, start, end)] = SCANNER.matches(
        f"{random_prose(0, 3)} {incomplete_terms} {random_prose(1, 3)}"
    )
    assert (
        matched_name == name
        and 0.9 < dice < 1
        and end - start > 0.99 * len(incomplete_terms)
    )


def test_concatenated_full_texts_are_matched_separately():
    matches = SCANNER.matches(
        "\n-- next file --\n".join(text for _, text in FULL_TEXTS)
    )
    assert sorted(match[:2] for match in matches) == [
        (name, 1.0) for name, _ in FULL_TEXTS
    ]


def test_pruning_preserves_the_best_match():
    rng, n_matched = random.Random(4), 0
    for _ in range(150):
        templates = [rng.choices("abcde", k=rng.randint(3, 12)) for _ in range(4)]
        words = rng.choices("abcdef", k=25)
        best = (-99, 0)
        for template in templates:
            for start, end in combinations(range(len(words)), 2):
                passage_bigrams = set(pairwise(words[start : end + 1]))
                template_bigrams = set(pairwise(template))
                dice = (
                    2
                    * len(passage_bigrams & template_bigrams)
                    / (len(passage_bigrams) + len(template_bigrams))
                )
                if dice >= 0.6 and 3 * (end - start) <= 7 * (len(template) - 1):
                    best = max(
                        best,
                        (
                            len(passage_bigrams & template_bigrams)
                            - len(passage_bigrams ^ template_bigrams),
                            dice,
                        ),
                    )
        matches = LicenseScanner(
            [("t", " ".join(template)) for template in templates], 0.6
        ).matches(" ".join(words))
        assert (matches[0][1] if matches else 0) == pytest.approx(best[1])
        n_matched += bool(matches)
    assert 30 < n_matched < 150


def test_match_offsets_index_into_the_original_text(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Free for friends of the house.")
    text = f"İ😀 {random_prose(0, 15_000)}\nAll rights reserved. Free for friends of the house!"
    docs = make_documents(
        spark, [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)]
    ).selectExpr("*", "1 AS license")
    first, second, *edge_case_rows = records = to_records(
        scan_licenses(docs, [*STANDARD_TEMPLATES, *read_templates(tmp_path)])
    )
    assert first == second and (first["license"], first["dice"]) == ("House-1.0", 1)
    passages = [
        text[match["start"] : match["end"]] for match in first["license_matches"]
    ]
    assert passages == ["Free for friends of the house", "All rights reserved"]
    assert [
        (row["license"], row["dice"], row["license_matches"]) for row in edge_case_rows
    ] == [(None, None, [])] * 7
    assert_extra_columns_preserved(records)
