"""Detect licences in documents and score how much they restrict reuse.

One Aho-Corasick automaton finds all notice phrases and `SPDX-License-Identifier` tags in a single
pass over the words. Tag values and notices joined by "or" are then evaluated as licence
expressions. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from shoptally.llm.arrays import sizes_to_bounds
from shoptally.llm.frames import doc_id, to_utf8_bytes
from shoptally.llm.license_terms import LicenseTerms, evaluate, leading_tokens
from shoptally.llm.texts import ALPHANUMERIC, Texts, Words, slice_bounds

# Names of the four most common licence families, mapped to their labels.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Adds versions, variants, other licences and distinctive phrases from licence texts.
NOTICES = BASE_NOTICES | {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license 2 0": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0-1.0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

SPDX_TAG = "spdx license identifier"

# Fallback label for a tag with a malformed expression.
UNPARSEABLE_TAG = "unreadable-tag"

# Matches the separator between two notices that are offered as alternatives.
_OR_SEPARATOR = re.compile(
    rb"[\s\d.,]*or[\s,]+(at your option[\s,]+)?(under\s+)?(the\s+)?"
)
_TAG_VALUE = re.compile(rb"[ \t]*:?([^\r\n]*)")

_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"phrase": pa.string(), "label": pa.string(), "word": pa.int64()})
        ),
        "licenses": pa.list_(pa.string()),
        "expression": pa.string(),
        "restriction": pa.float64(),
    }
)


class _PhraseMatch(NamedTuple):
    """A matched phrase, with its starting word index and byte span within the text."""

    word: int
    start: int
    end: int
    phrase: str


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Return the `doc_id` and licence findings for each row.

    Words are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters. `notices`
    maps phrases, written as such words separated by single spaces, to labels.

    - `n_words`: the word count
    - `notices`: every phrase match, including overlapping ones, as `(phrase, label, word)`
    - `licenses`: the notice labels and tag identifiers, deduplicated and sorted
    - `expression`: the combined licence expression, or null if there is none; a longer notice
      overrides any notice it contains
    - `restriction`: the expression's score, from 0 (no stated restriction) to 1 (no reuse)

    A null or empty text has no words and no findings. A malformed tag counts as `UNPARSEABLE_TAG`.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_texts(column: pa.Array) -> pa.Array:
        rows = []
        for start, end in slice_bounds(column):
            texts = column[start:end].to_pylist()
            concatenated = Texts.of(texts)
            words = concatenated.words(ALPHANUMERIC)
            matches = _find_phrases(automaton, concatenated, words)
            for index, n_words in enumerate(words.counts.tolist()):
                rows.append((n_words, *_judge(texts[index], matches[index], notices)))
        return pa.array(rows, _FINDINGS_TYPE)

    return documents.select(
        doc_id(), scan_texts(to_utf8_bytes()).alias("found")
    ).select("doc_id", "found.*")


def _find_phrases(
    automaton, texts: Texts, words: Words
) -> dict[int, list[_PhraseMatch]]:
    """Return phrase matches by text index, scanning the words with a single space after each."""
    chars = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = np.frombuffer(words.data.translate(ALPHANUMERIC), bool).copy()
    chars[words.ends], keep_mask[words.ends] = ord(" "), True
    space_offsets = sizes_to_bounds(words.ends - words.starts + 1)
    matches = defaultdict(list)
    for match_end, phrase in automaton.iter(
        " " + chars[keep_mask].tobytes().decode("latin-1")
    ):
        last_word = np.searchsorted(space_offsets, match_end) - 1
        first_word = last_word - phrase.count(" ")
        text_index = int(texts.text_at(words.starts[first_word]))
        if last_word < words.bounds[text_index + 1]:
            offset = texts.bounds[text_index]
            start = words.starts[first_word] - offset
            end = words.ends[last_word] - offset
            matches[text_index].append(
                _PhraseMatch(first_word - words.bounds[text_index], start, end, phrase)
            )
    return matches


def _judge(
    text: bytes, matches: list[_PhraseMatch], notices: Mapping[str, str]
) -> tuple:
    if not matches:
        return [], [], None, 0.0
    matches = sorted(matches, key=lambda match: (match.start, -match.end))
    occurrences = [
        (match.phrase, notices[match.phrase], match.word)
        for match in matches
        if match.phrase != SPDX_TAG
    ]
    expressions = sorted(
        {
            _evaluate_with_fallback(tokens)
            for tokens in _extract_expressions(text.lower(), matches, notices)
        }
    )
    licenses = {label for _, label, _ in occurrences}.union(
        *(terms.licenses for terms in expressions)
    )
    operands = [
        terms.within("and") if len(expressions) > 1 else terms.text
        for terms in expressions
    ]
    restriction = max(terms.restriction for terms in expressions)
    return occurrences, sorted(licenses), " AND ".join(operands), restriction


def _extract_expressions(
    text: bytes, matches: list[_PhraseMatch], notices: Mapping[str, str]
) -> Iterator[list[str]]:
    """Yield the expression tokens for each SPDX tag and for each notice with its alternatives."""
    tags = [match for match in matches if match.phrase == SPDX_TAG]
    for tag, limit in zip(
        tags, [next_tag.start for next_tag in tags[1:]] + [len(text)]
    ):
        yield leading_tokens(_TAG_VALUE.match(text, tag.end, limit)[1].decode())
    tokens, previous_end = [], 0
    for match in matches:
        if match.phrase == SPDX_TAG or match.start < previous_end:
            continue
        if tokens and not _OR_SEPARATOR.fullmatch(text, previous_end, match.start):
            yield tokens[1:]
            tokens = []
        tokens += ["or", notices[match.phrase]]
        previous_end = match.end
    if tokens:
        yield tokens[1:]


def _evaluate_with_fallback(tokens: list[str]) -> LicenseTerms:
    try:
        return evaluate(tokens)
    except ValueError:
        return evaluate([UNPARSEABLE_TAG])
