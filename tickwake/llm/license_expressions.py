"""Parse SPDX license expressions with the shunting-yard algorithm and score restrictiveness."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Restriction score for each license family, from 0 (unrestricted) to 1 (no reuse).
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED = 0.8
RESERVED = 1.0
# Label patterns by family. The first match wins; unknown licenses default to all rights reserved.
_LICENSE_FAMILIES = (
    (re.compile(r"(cc0|unlicense|0bsd|public-domain)\b"), PUBLIC_DOMAIN),
    (re.compile(r"(cc-by-nc|cc-by-nd|busl|sspl)\b"), LIMITED),
    (re.compile(r"(gpl|agpl|gfdl|eupl|odbl|cc-by-sa)\b"), COPYLEFT),
    (re.compile(r"(lgpl|mpl|epl|cddl)\b"), WEAK_COPYLEFT),
    (re.compile(r"(mit|apache|bsd|isc|zlib|bsl|psf|artistic|cc-by)\b"), PERMISSIVE),
)
# License exceptions that allow other works to link to copyleft code.
_LINKING_EXCEPTION = re.compile(
    r"(classpath|gcc|llvm|font|bison|autoconf|linux-syscall)\b"
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class MalformedExpression(ValueError):
    """Raised when the tokens do not form a valid license expression."""


class LicenseTerms(NamedTuple):
    """An expression's license labels and the restriction score of its most permissive option."""

    labels: frozenset[str]
    restriction: float


def read_tokens(text: str, start: int = 0) -> list[str]:
    """Tokenize the single-line expression at offset ``start`` of lowercase text.

    Stops at an invalid character or where an operator is expected but missing, so trailing
    comment delimiters and prose are ignored.
    """
    tokens: list[str] = []
    while match := _TOKEN.match(text, start):
        token, start = match[1], match.end()
        expects_operator = (
            tokens and tokens[-1] != "(" and tokens[-1] not in _PRECEDENCE
        )
        if expects_operator and token != ")" and token not in _PRECEDENCE:
            break
        tokens.append(token)
    return tokens


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix. ``with`` binds tightest, then ``and``, then ``or``."""
    output: list[str] = []
    operators: list[str] = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise MalformedExpression(f"unexpected {token!r}")
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while operators and _PRECEDENCE.get(operators[-1], -1) >= _PRECEDENCE.get(
                token, 0
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif operators:
                operators.pop()
            else:
                raise MalformedExpression("a bracket closes that was not opened")
    if expects_operand or "(" in operators:
        raise MalformedExpression("the expression is cut short")
    return output + operators[::-1]


def evaluate(tokens: Iterable[str]) -> LicenseTerms:
    """Evaluate an expression: ``or`` takes the lower restriction score, ``and`` the higher.

    ``with`` pairs one license with one exception; a linking exception reduces copyleft to weak
    copyleft.
    """
    labels: set[str] = set()

    def resolve_score(operand: str | float) -> float:
        if not isinstance(operand, str):
            return operand
        labels.add(label := get_license_label(operand))
        return next(
            (score for pattern, score in _LICENSE_FAMILIES if pattern.match(label)),
            RESERVED,
        )

    stack: list[str | float] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    resolve_score(left), resolve_score(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            exception_applies = resolve_score(
                left
            ) == COPYLEFT and _LINKING_EXCEPTION.match(right)
            stack.append(WEAK_COPYLEFT if exception_applies else resolve_score(left))
        else:
            raise MalformedExpression("'with' takes one licence and one exception")
    restriction = resolve_score(stack.pop())
    return LicenseTerms(frozenset(labels), restriction)


def get_license_label(identifier: str) -> str:
    """Normalize an SPDX identifier to a short label, e.g. ``gpl-3.0-or-later`` to ``gpl-3``."""
    return re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier, count=1)


def format_expression(tokens: Iterable[str]) -> str:
    """Format tokens as an expression string with uppercase operators."""
    expression = " ".join(
        token.upper() if token in _PRECEDENCE else token for token in tokens
    )
    return expression.replace("( ", "(").replace(" )", ")")
