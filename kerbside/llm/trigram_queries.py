"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A query is a trigram, an ``AllOf`` or ``AnyOf`` of queries, or ``None``, which matches every text.
Trigrams are lower-case printable ASCII. A query may produce false positives but never false
negatives: unsupported syntax adds no constraints.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

# Size limits for tracking a subpattern as a set of exact strings.
MAX_STRINGS = 16
MAX_CLASS_CHARACTERS = 8

# Flags and escapes that Python's parser accepts but interprets differently from Java, which does
# the actual matching.
_JAVA_INCOMPATIBLE_SYNTAX = re.compile(r"\(\?[a-z-]*[ux]|\\0|\\b\{|\[[^\]]*\[")


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Query", ...]


type Query = str | AllOf | AnyOf | None
# The result of analyzing a subpattern: the exact set of strings it matches, or else a query.
type _Known = frozenset[str] | Query


def required_trigrams(pattern: str) -> Query:
    """Return a trigram query satisfied by every text that contains a match of the Java regex."""
    if _JAVA_INCOMPATIBLE_SYNTAX.search(pattern):
        return None
    try:
        with warnings.catch_warnings(action="error"):
            parse_tree = _parser.parse(pattern)
    except (re.error, Warning):
        return None
    return _as_query(_analyze_sequence(parse_tree))


def trigrams_of(query: Query) -> set[str]:
    if isinstance(query, AllOf | AnyOf):
        return set().union(*map(trigrams_of, query.parts))
    return {query} if query else set()


def _analyze_sequence(nodes: Iterable[tuple]) -> _Known:
    return _analyze_concatenation(
        _analyze_node(opcode.name, operand) for opcode, operand in nodes
    )


def _analyze_concatenation(parts: Iterable[_Known]) -> _Known:
    """Concatenate exact string sets up to ``MAX_STRINGS``, then AND the resulting segments."""
    segments, strings = [], frozenset([""])
    for part in parts:
        if not isinstance(part, frozenset):
            segments, strings = [*segments, strings, part], frozenset([""])
        elif len(strings) * len(part) > MAX_STRINGS:
            segments, strings = [*segments, strings], part
        else:
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in part
            )
    return _and_queries(map(_as_query, [*segments, strings])) if segments else strings


def _analyze_node(opcode: str, operand) -> _Known:
    match opcode:
        case "LITERAL":
            return _analyze_char_class([operand])
        case "IN" if all(member.name in ("LITERAL", "RANGE") for member, _ in operand):
            ranges = (
                value if member.name == "RANGE" else (value, value)
                for member, value in operand
            )
            return _analyze_char_class(
                [code for low, high in ranges for code in range(low, high + 1)]
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return frozenset([""])
        case "SUBPATTERN":
            return _analyze_sequence(operand[-1])
        case "ATOMIC_GROUP":
            return _analyze_sequence(operand)
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = operand
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([_analyze_sequence(body), frozenset([""])])
            repeats = [_analyze_sequence(body)] * min(min_count, 3)
            return _analyze_concatenation(
                repeats if max_count == len(repeats) else [*repeats, None]
            )
    return None


def _analyze_char_class(code_points: list[int]) -> _Known:
    if not all(0x20 <= code <= 0x7E for code in code_points):
        return None
    characters = frozenset(chr(code).lower() for code in code_points)
    return characters if len(characters) <= MAX_CLASS_CHARACTERS else None


def _analyze_alternation(branches: list[_Known]) -> _Known:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _or_queries(map(_as_query, branches))


def _as_query(known: _Known) -> Query:
    if not isinstance(known, frozenset):
        return known
    # An alternative that contains another alternative as a substring is redundant.
    minimal = sorted(
        text for text in known if not any(other in text for other in known - {text})
    )
    return _or_queries(
        _and_queries(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _and_queries(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(filter(None, queries)))
    return AllOf(parts) if len(parts) > 1 else next(iter(parts), None)


def _or_queries(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    return None if None in parts else AnyOf(parts) if len(parts) > 1 else parts[0]
