"""Parse SPDX license expressions with the shunting-yard algorithm and rate how much they restrict reuse."""

import re
from collections.abc import Mapping
from typing import NamedTuple

PUBLIC_DOMAIN = 0.1
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
UNKNOWN = 0.9
RESERVED = 1.0

# Restriction score per license family, keyed by identifier prefix. The longest matching prefix is used.
RESTRICTIONS = {
    **dict.fromkeys("0bsd cc0 public-domain unlicense".split(), PUBLIC_DOMAIN),
    **dict.fromkeys("apache bsd bsl cc-by isc mit python zlib".split(), PERMISSIVE),
    **dict.fromkeys("cddl epl lgpl mpl".split(), WEAK_COPYLEFT),
    **dict.fromkeys("agpl cc-by-sa eupl gfdl gpl odbl".split(), COPYLEFT),
    **dict.fromkeys("busl cc-by-nc cc-by-nd sspl".split(), LIMITED_USE),
    "all-rights-reserved": RESERVED,
}

# Exceptions that limit a copyleft license to the work itself.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?)")


class MalformedExpression(ValueError):
    """Raised when text does not start with a complete, valid license expression."""


class RatedExpression(NamedTuple):
    """A fully parenthesized expression with its restriction score (0 to 1) and license labels."""

    expression: str
    restriction: float
    licenses: tuple[str, ...]


def label_of(identifier: str) -> str:
    """Normalize an identifier to its notice label, e.g. ``apache-2`` for ``apache-2.0`` or ``cc-by`` for any version."""
    base_id = re.sub(r"(\+|-only|-or-later)$", "", identifier)
    return (
        re.sub(r"-\d\.\d.*", "", base_id)
        if base_id.startswith(("cc-", "cc0-"))
        else base_id.removesuffix(".0")
    )


def get_restriction(
    identifier: str, restrictions: Mapping[str, float] = RESTRICTIONS
) -> float:
    families = (
        family
        for family in restrictions
        if f"{identifier.rstrip('+')}-".startswith(f"{family}-")
    )
    return restrictions.get(max(families, key=len, default=""), UNKNOWN)


def to_postfix(text: str, start: int = 0) -> list[str]:
    """Convert the lowercase expression at offset ``start`` to postfix tokens.

    Parsing stops at the end of the line or at the first unexpected token, such as a comment terminator.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1], match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and _PRECEDENCE.get(token):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise MalformedExpression("An operand or a closing bracket is missing.")
    return output + operator_stack[::-1]


def _render_expression(tree: str | tuple) -> str:
    fragments, stack = [], [tree]
    while stack:
        if isinstance(node := stack.pop(), str):
            fragments.append(node)
        else:
            left, operator, right = node
            stack += [")", right, f" {operator} ", left, "("]
    return "".join(fragments)


def evaluate(
    postfix: list[str], restrictions: Mapping[str, float] = RESTRICTIONS
) -> RatedExpression:
    """Evaluate a postfix license expression and compute its restriction score.

    ``and`` takes the more restrictive operand, ``or`` takes the less restrictive one, and ``with`` downgrades
    copyleft to weak copyleft for linking exceptions. The tree is rendered once at the end, so evaluation
    takes linear time regardless of length or nesting depth.
    """
    stack, licenses = [], []
    ratings = {token: get_restriction(token, restrictions) for token in set(postfix)}
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((token, ratings[token]))
            licenses.append(token)
            continue
        (right, right_restriction), (left, restriction) = stack.pop(), stack.pop()
        if token != "with":
            restriction = (max if token == "and" else min)(
                restriction, right_restriction
            )
        elif not isinstance(left, str) or not isinstance(right, str):
            raise MalformedExpression("An exception belongs to a single licence.")
        elif licenses.pop().startswith(LINKING_EXCEPTIONS) and restriction == COPYLEFT:
            restriction = WEAK_COPYLEFT
        stack.append(((left, token, right), restriction))
    tree, restriction = stack.pop()
    return RatedExpression(
        _render_expression(tree),
        restriction,
        tuple(map(label_of, dict.fromkeys(licenses))),
    )
