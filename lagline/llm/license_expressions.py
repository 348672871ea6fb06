"""Parse SPDX licence expressions with the shunting-yard algorithm and evaluate their restriction level."""

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "reserved",
)

# Licence families (SPDX identifiers without a version) by category.
_FAMILIES = {
    "public-domain": ("cc0", "unlicense", "0bsd", "public-domain"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "bsl", "python", "cc-by"),
    "weak-copyleft": ("lgpl", "mpl", "epl", "cddl"),
    "copyleft": ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    "restricted": (
        "cc-by-nc",
        "cc-by-nd",
        "cc-by-nc-sa",
        "cc-by-nc-nd",
        "busl",
        "sspl",
    ),
    "reserved": ("reserved",),
}
_FAMILY_LEVELS = {
    family: CATEGORIES.index(category)
    for category, families in _FAMILIES.items()
    for family in families
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


class LicenseTerms(NamedTuple):
    """An expression's restriction level (an index into `CATEGORIES`) and the licence families it references."""

    level: int
    labels: frozenset[str]


def get_restriction_level(label: str) -> int:
    return _FAMILY_LEVELS.get(label, CATEGORIES.index("unknown"))


def _is_identifier(token: str) -> bool:
    return token[:1].isascii() and token[:1].isalnum() and token not in _PRECEDENCE


def _to_postfix(line: str) -> list[str] | None:
    """Convert the line's leading expression to postfix. Parsing stops where an expected operator is missing."""
    tokens = [*_TOKEN_PATTERN.findall(line.lower()), ""]
    output = []
    operator_stack = []
    previous = "("
    for token in tokens:
        if previous == "(" or previous in _PRECEDENCE:
            if _is_identifier(token):
                output.append(token)
            elif token == "(" and previous != "with":
                operator_stack.append(token)
            else:
                return None
        elif token in _PRECEDENCE:
            if token == "with" and (previous == ")" or operator_stack[-1:] == ["with"]):
                return None
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
        previous = token
    return None if "(" in operator_stack else output + operator_stack[::-1]


def _resolve_operand(operand: LicenseTerms | str) -> LicenseTerms:
    if isinstance(operand, LicenseTerms):
        return operand
    parts = operand.removesuffix("+").split("-")
    families = ("-".join(parts[:length]) for length in range(len(parts), 0, -1))
    label = next((family for family in families if family in _FAMILY_LEVELS), "other")
    return LicenseTerms(get_restriction_level(label), frozenset([label]))


def evaluate_license_expression(line: str) -> LicenseTerms | None:
    """Evaluate the case-insensitive expression at the start of a line. Return None if it is malformed.

    OR offers a choice, so the less restrictive operand applies; AND requires both, so the more restrictive one
    applies. A WITH exception downgrades copyleft to weak copyleft. Precedence is WITH, then AND, then OR.
    """
    stack: list[LicenseTerms | str] = []
    for token in _to_postfix(line) or ():
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right = _resolve_operand(stack.pop())
        left = _resolve_operand(stack.pop())
        if token == "with":
            is_copyleft = CATEGORIES[left.level] == "copyleft"
            stack.append(
                left._replace(level=CATEGORIES.index("weak-copyleft"))
                if is_copyleft
                else left
            )
        else:
            stack.append(
                LicenseTerms(
                    (min if token == "or" else max)(left.level, right.level),
                    left.labels | right.labels,
                )
            )
    return _resolve_operand(stack[0]) if stack else None
