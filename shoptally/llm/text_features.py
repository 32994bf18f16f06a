"""Features that distinguish prose from low-quality text in any language with space-delimited words."""

import numpy as np

from shoptally.llm.arrays import combine_hashes, group_indices, run_bounds
from shoptally.llm.texts import ALPHANUMERIC, Texts, byte_table

_BYTE_CLASSES = {
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "stops_and_commas": rb"[.,]",
    "exclamations": rb"[!?]",
    "symbols": rb"[#$%&*+/<=>@\[\\\]^_`{|}~]",
    "controls": rb"[\x00-\x08\x0E-\x1F\x7F]",
}
_BYTE_TO_CLASS = sum(
    class_id * np.frombuffer(byte_table(pattern), np.uint8)
    for class_id, pattern in enumerate(_BYTE_CLASSES.values(), start=1)
).tobytes()
_NON_NEWLINE = byte_table(rb"[^\r\n]")
_SENTENCE_END = np.frombuffer(byte_table(rb"""[.!?"')]"""), bool)

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "non_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
)


def text_features(texts: Texts) -> np.ndarray:
    """Compute one row of `FEATURES` per text.

    All features except the `log_*` ones are fractions. Every feature is 0 for an empty text.
    """
    n_texts = len(texts)
    raw = np.frombuffer(texts.data, np.uint8)
    words = texts.words()
    lines = texts.words(_NON_NEWLINE)
    word_to_text = group_indices(words.counts)
    line_to_text = group_indices(lines.counts)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_text, values, n_texts) / n_words

    in_same_text = word_to_text[2:] == word_to_text[:-2]
    trigrams = combine_hashes(combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])[
        in_same_text
    ]
    repeated_words, max_word_repeats = _count_repeats(word_to_text, hashes, n_texts)
    return np.column_stack(
        [
            _byte_class_fractions(texts),
            np.log1p(words.counts),
            np.log1p(average_over_words(lengths)),
            np.log1p(words.counts / n_lines),
            average_over_words(lengths <= 3),
            average_over_words(~np.frombuffer(ALPHANUMERIC, bool)[raw[words.starts]]),
            repeated_words / n_words,
            max_word_repeats / n_words,
            _count_repeats(word_to_text[2:][in_same_text], trigrams, n_texts)[0]
            / n_words,
            _count_repeats(line_to_text, lines.hashes(), n_texts)[0] / n_lines,
            np.bincount(line_to_text, ~_SENTENCE_END[raw[lines.ends - 1]], n_texts)
            / n_lines,
        ]
    )


def _byte_class_fractions(texts: Texts) -> np.ndarray:
    class_ids = np.frombuffer(texts.data.translate(_BYTE_TO_CLASS), np.uint8)
    n_classes = len(_BYTE_CLASSES)
    positions = np.flatnonzero(class_ids > 0)
    text_indices = group_indices(np.diff(np.searchsorted(positions, texts.bounds)))
    counts = np.bincount(
        text_indices * n_classes + class_ids[positions] - 1,
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(-1, n_classes) / np.diff(texts.bounds)[:, None]


def _count_repeats(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total repeat count and the repeat count of its most frequent item.

    The first occurrence of an item is not counted.
    """
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    bounds = run_bounds(keys)
    text_indices = keys[bounds[:-1]] >> 40
    repeats = np.diff(bounds) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    return np.bincount(text_indices, repeats, n_texts), max_repeats
