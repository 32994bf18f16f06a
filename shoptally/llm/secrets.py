"""Detect and redact credentials with one deterministic finite automaton (DFA) for all rules.

A single backward pass over the bytes finds the match starts of every rule, at a cost independent of
the number of rules. Each rule's own DFA then scans forward from only those positions to find the
match ends. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from shoptally.llm.automata import compile_patterns
from shoptally.llm.frames import doc_id, to_utf8_bytes
from shoptally.llm.texts import Texts, slice_bounds


@dataclass(frozen=True)
class Rule:
    """A detection rule: a `secret` pattern preceded by an optional prefix pattern, `lead`.

    Secrets shorter than `min_length` bytes are ignored. The reported span covers only the secret,
    unless `whole_match` is set, in which case it includes the prefix.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of common tokens and keys.
RULES = BASE_RULES + (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    Rule("google", r"AIza[\w-]+", min_length=39),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule(
        "bearer", r"[\w.~+/=-]+", min_length=16, lead=r"(?i:authorization: *bearer +)"
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Scanner:
    """Scans texts for secrets using DFAs compiled from a list of rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        full_patterns = [f"({rule.lead})({rule.secret})" for rule in rules]
        self._beginnings = compile_patterns(full_patterns, anywhere=True, backward=True)
        self._leads = [compile_patterns([rule.lead]) for rule in rules]
        self._secrets = [compile_patterns([rule.secret]) for rule in rules]

    def scan(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as `(kind, start, end)`, ordered by start and then by rule.

        Offsets are in code points.
        """
        batch = Texts.of(texts)
        states = self._beginnings.states(batch.data[::-1])[::-1]
        match_starts = np.flatnonzero((self._beginnings.accepts != 0).take(states))
        rule_masks = self._beginnings.accepts[states[match_starts]]
        spans_by_text = [[] for _ in texts]
        for rule_index in range(len(self.rules)):
            for start, end in self._matches(
                rule_index,
                batch.data,
                match_starts[(rule_masks >> rule_index) & 1 == 1],
            ):
                text_index = batch.text_at(start)
                offset = int(batch.bounds[text_index])
                spans_by_text[text_index].append(
                    (start - offset, rule_index, end - offset)
                )
        return [
            list(self._in_code_points(text, spans))
            for text, spans in zip(texts, spans_by_text)
        ]

    def _matches(
        self, rule_index: int, data: bytes, match_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the non-overlapping, leftmost-longest matches of a rule.

        Secrets shorter than `min_length` are skipped but still consume their input.
        """
        end = 0
        for match_start in match_starts.tolist():
            if match_start < end:
                continue
            for secret_start in reversed(
                self._leads[rule_index].match_ends(data, match_start)
            ):
                if ends := self._secrets[rule_index].match_ends(data, secret_start):
                    end = ends[-1]
                    if end - secret_start >= self.rules[rule_index].min_length:
                        yield (
                            match_start
                            if self.rules[rule_index].whole_match
                            else secret_start
                        ), end
                    break

    def _in_code_points(
        self, text: bytes, spans: list
    ) -> Iterator[tuple[str, int, int]]:
        byte_offset = char_offset = 0
        for start, rule_index, end in sorted(spans):
            byte_offset, char_offset = start, char_offset + len(
                text[byte_offset:start].decode()
            )
            yield self.rules[rule_index].kind, char_offset, char_offset + len(
                text[start:end].decode()
            )

    def scan_column(self, column: pa.Array) -> Iterator[tuple[bytes, list]]:
        """Yield each text in the column with its secret spans."""
        for start, end in slice_bounds(column):
            texts = column[start:end].to_pylist()
            yield from zip(texts, self.scan(texts))


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and `secrets`, an array of `(kind, start, end)`, for every row.

    Each span covers the secret, plus its prefix if the rule sets `whole_match`. Offsets are in code
    points, end exclusive. Spans are ordered by start and then by rule. Spans from the same rule
    never overlap, but spans from different rules may. Null or empty text yields an empty array.
    """
    scanner = Scanner(rules)

    @arrow_udf("array<struct<kind string, start bigint, end bigint>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in scanner.scan_column(texts)], _SPANS_TYPE)

    return documents.select(
        doc_id(), find_secrets_udf(to_utf8_bytes()).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, using a single mask for overlapping secrets.

    All rows and all other columns are preserved, and null text stays null.
    """
    scanner = Scanner(rules)

    def mask_spans(text: str, spans: list) -> str:
        segments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    @arrow_udf("string")
    def redact_secrets_udf(texts: pa.Array) -> pa.Array:
        scan_results = scanner.scan_column(texts)
        redacted = [
            mask_spans(text.decode(), spans) if spans else None
            for text, spans in scan_results
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", coalesce(redact_secrets_udf(to_utf8_bytes()), "text")
    )
