"""Tokenization with a `tokenizers` model, cached so each distinct word is encoded once per task.

A byte-level model never merges across pre-token boundaries. Texts are split only at positions
guaranteed to be such boundaries, so the token IDs exactly match those from encoding the full text.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptally.llm.arrays import sizes_to_bounds, list_array
from shoptally.llm.texts import byte_table

# The cache is cleared when it exceeds this size.
CACHE_BYTES = 64 << 20

# Bytes that cannot start whitespace (ASCII or Unicode) or an added token such as `<|end|>`.
_WORD_START = byte_table(rb"[!-;=-~\xC3-\xE0\xE4-\xF4]")
_ASCII_LETTER = byte_table(rb"[A-Za-z]")
_CLAUSE_MARK = byte_table(rb"[.,;:!?]")

# A chunk matching this pattern is a single pre-token, so it can bypass the pre-tokenizer.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level models map visible bytes to themselves and all others to code points from 256 upward.
_NON_PRINTABLE = np.array(
    [value == 32 or not chr(value).isprintable() for value in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _NON_PRINTABLE, 255 + np.cumsum(_NON_PRINTABLE), np.arange(256)
).astype("<u2")

_CHUNKS_PER_CALL = 1024


class Encoder:
    """Encodes text without special tokens. `tokenizer_json` is the content of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the UTF-8 texts and the bounds of each text's IDs."""
        if self._token_bytes is None:
            ids = [self._ids(text.decode()) for text in texts]
            return np.concatenate(ids), sizes_to_bounds([len(part) for part in ids])
        data = b"".join(texts)
        text_bounds = sizes_to_bounds([len(text) for text in texts])
        chunk_bounds = _find_chunk_boundaries(data, text_bounds)
        chunks = pa.Array.from_buffers(
            pa.large_string(),
            len(chunk_bounds) - 1,
            [None, pa.py_buffer(chunk_bounds), pa.py_buffer(data)],
        ).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_bounds, text_bounds)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._encoded.nbytes > CACHE_BYTES:
            self._forget()
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.asarray(pc.match_substring_regex(chunks.take(misses), _LATIN_WORD))
        for indices, encode in (
            (misses[is_word], self._word_ids),
            (misses[~is_word], self._chunk_ids),
        ):
            if len(indices):
                cache_indices[indices] = len(self._chunks) + np.arange(len(indices))
                self._learn(chunks.take(indices), encode)
        return self._encoded.take(cache_indices)

    def _learn(
        self, chunks: pa.Array, encode: Callable[[pa.Array], np.ndarray]
    ) -> None:
        """Encode and cache the chunks, assigning token IDs to chunks by cumulative byte length."""
        batch_starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        ids = np.concatenate(
            [encode(chunks.slice(start, _CHUNKS_PER_CALL)) for start in batch_starts]
        )
        chunk_bounds = sizes_to_bounds(pc.binary_length(chunks).to_numpy())
        encoded = list_array(
            np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), chunk_bounds), ids
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._encoded = pa.concat_arrays([self._encoded, encoded])

    def _word_ids(self, words: pa.Array) -> np.ndarray:
        raw = np.frombuffer(
            "!".join(words.to_numpy(zero_copy_only=False)).encode(), np.uint8
        )
        pre_tokens = _BYTE_TO_UNICODE[raw].tobytes().decode("utf-16-le").split("!")
        tokens_by_word = map(self._tokenizer.model.tokenize, pre_tokens)
        return np.array(
            [token.id for tokens in tokens_by_word for token in tokens], "<u4"
        )

    def _chunk_ids(self, chunks: pa.Array) -> np.ndarray:
        return self._ids(chunks.to_pylist())

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._encoded = pa.array([], pa.list_(pa.uint32()))


def _find_chunk_boundaries(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which `data` can be split without changing its tokenization.

    Splits occur at text boundaries, before a word's leading space, on both sides of a newline that
    precedes a word, and between an ASCII letter and clause punctuation that follows it.
    """
    raw = np.frombuffer(data, np.uint8)
    can_start_word, is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_WORD_START, _ASCII_LETTER, _CLAUSE_MARK)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    precedes_word = can_start_word[1:] & ~is_boundary[1:-1]
    is_line_break = (raw[:-1] == ord("\n")) & precedes_word
    is_boundary[:-2] |= is_line_break | ((raw[:-1] == ord(" ")) & precedes_word)
    is_boundary[1:-1] |= is_line_break | (is_letter[:-1] & is_punctuation[1:])
    return np.flatnonzero(is_boundary)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by ID, or None if the tokenizer cannot be applied per chunk."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    required_settings = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    if config["normalizer"] or not required_settings.items() <= pre_tokenizer.items():
        return None
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    for token in added_tokens:
        content = token["content"].encode()
        spans_chunks = (
            len(_find_chunk_boundaries(content, np.array([0, len(content)]))) > 2
        )
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if spans_chunks or is_context_sensitive or not content.startswith(b"<"):
            return None
        lengths[token["id"]] = len(content)
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
