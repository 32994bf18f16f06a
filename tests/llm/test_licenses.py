import random

import pytest
from shoptally.llm.license_terms import evaluate, leading_tokens, to_postfix
from shoptally.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, extract_words
from tests.support.results import collect_rows

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_notice_positions(
    text: str | None, notices: dict[str, str]
) -> list[tuple[str, str, int]]:
    words = [word.decode() for word in extract_words(text, WORD_PATTERN)]
    return sorted(
        (phrase, label, pos)
        for phrase, label in notices.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos:][: phrase.count(" ") + 1] == phrase.split()
    )


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("a or b and c with d".split()) == "a b c d with and or".split()
    assert to_postfix("( a or b ) and c and d".split()) == "a b or c and d and".split()


@pytest.mark.parametrize(
    "line, text, restriction",
    [
        ("mit or gpl-3.0-only", "mit OR gpl-3.0-only", 0.1),
        ("mit and gpl-2.0+ */", "mit AND gpl-2.0+", 0.6),
        ("mit or gpl-3.0 and agpl-3.0", "mit OR gpl-3.0 AND agpl-3.0", 0.1),
        ("((mit or gpl-3.0)) and agpl-3.0", "(mit OR gpl-3.0) AND agpl-3.0", 0.7),
        (
            "gpl-2.0 with classpath-exception-2.0",
            "gpl-2.0 WITH classpath-exception-2.0",
            0.45,
        ),
        ("cc-by-nc-4.0. and some prose", "cc-by-nc-4.0", 0.9),
        ("homemade-1.0 for this file", "homemade-1.0", 0.8),
    ],
)
def test_evaluates_license_expressions(line, text, restriction):
    terms = evaluate(leading_tokens(line))
    assert (terms.text, terms.restriction) == (text, pytest.approx(restriction))


@pytest.mark.parametrize(
    "line", ["", "mit or", "(mit", "mit)", "or mit", "()", "(a or b) with c"]
)
def test_rejects_malformed_expressions(line):
    with pytest.raises(ValueError):
        evaluate(leading_tokens(line))


def test_scan_detects_spdx_tags_and_license_notices(spark):
    cases = [
        ("// SPDX-License-Identifier: MIT OR GPL-2.0\nand x", "mit OR gpl-2.0", 0.1),
        ("SPDX-License-Identifier: (MIT", "unreadable-tag", 0.8),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc", 0.9),
        ("Apache License, Version 2.0, or the MIT license", "apache-2.0 OR mit", 0.1),
        (
            "MIT License or CC BY. All rights reserved",
            "all-rights-reserved AND (mit OR cc-by)",
            1,
        ),
        ("A summit license, mit licenses and émit license", None, 0),
    ]
    licenses_df = scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    rows = collect_rows(licenses_df, "doc_id", "expression", "restriction", "licenses")
    assert [row[1:3] for row in rows] == [case[1:] for case in cases]
    assert (rows[0][3], rows[2][3]) == (["gpl-2.0", "mit"], ["cc-by", "cc-by-nc"])


def test_scan_finds_all_notice_positions_in_edge_case_rows(spark):
    rng = random.Random(0)
    tokens = "cc CC by nc sa mit License apache gnu general public é".split()
    separators = [" ", " ", "-", "\n", "_", ", ", "\xa0", ""]
    rows = make_edge_case_rows() + [
        (
            doc_id,
            "".join(
                rng.choice(separators) + rng.choice(tokens) for _ in range(doc_id % 40)
            ),
        )
        for doc_id in range(100, 500)
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, sorted(row.notices)) for row in actual
    ) == sort_rows(
        (
            doc_id,
            len(extract_words(text, WORD_PATTERN)),
            find_notice_positions(text, NOTICES),
        )
        for doc_id, text in rows
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
