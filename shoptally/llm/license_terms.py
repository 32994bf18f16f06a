"""Licence expressions such as `MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`, and their burden."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Restriction score per licence family, from 0 (unrestricted) to 1 (no reuse). Identifiers are
# assigned to a family by longest prefix match.
RESTRICTION_SCORES = {
    "0bsd": 0.0,
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "bsd": 0.1,
    "bsl": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION_SCORE = 0.8

# A WITH exception grants additional rights, so the licence's score is scaled by this factor.
WITH_EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """An evaluated expression. `operator` is the top-level operator, or None for a single licence."""

    text: str
    licenses: frozenset[str]
    restriction: float
    operator: str | None = None

    def within(self, operator: str) -> str:
        """Format the expression as an operand of `operator`, adding parentheses if needed."""
        needs_parens = (
            self.operator and _PRECEDENCE[self.operator] < _PRECEDENCE[operator]
        )
        return f"({self.text})" if needs_parens else self.text


def leading_tokens(line: str) -> list[str]:
    """Tokenise the expression at the start of a lowercase line, ignoring trailing prose."""
    tokens, position, expects_operator = [], 0, False
    while match := _TOKEN.match(line, position):
        token, position = match[1], match.end()
        if expects_operator and token != ")" and token not in _PRECEDENCE:
            break
        tokens.append(token)
        expects_operator = token != "(" and token not in _PRECEDENCE
    return tokens


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm; raise ValueError if malformed."""
    output = []
    operator_stack = []
    expects_operator = False
    for token in tokens:
        if expects_operator != (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError("unopened bracket")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operator = False
        else:
            output.append(token)
            expects_operator = True
    if not expects_operator or "(" in operator_stack:
        raise ValueError("unfinished expression")
    return output + operator_stack[::-1]


def evaluate(tokens: Iterable[str]) -> LicenseTerms:
    """Evaluate an expression: OR takes the lower score, AND the higher, and WITH scales it down."""
    stack = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(
                LicenseTerms(token, frozenset([token]), get_restriction_score(token))
            )
            continue
        right, left = stack.pop(), stack.pop()
        text = f"{left.within(token)} {token.upper()} {right.within(token)}"
        if token != "with":
            restriction = (min if token == "or" else max)(
                left.restriction, right.restriction
            )
            stack.append(
                LicenseTerms(text, left.licenses | right.licenses, restriction, token)
            )
        elif left.operator or right.operator:
            raise ValueError("WITH joins one licence and one exception")
        else:
            stack.append(
                LicenseTerms(
                    text, left.licenses, left.restriction * WITH_EXCEPTION_FACTOR, token
                )
            )
    return stack.pop()


def get_restriction_score(identifier: str) -> float:
    family = identifier.removesuffix("+")
    while family and family not in RESTRICTION_SCORES:
        family = family.rpartition("-")[0]
    return RESTRICTION_SCORES.get(family, UNKNOWN_RESTRICTION_SCORE)
