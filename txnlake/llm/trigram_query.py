"""Derive the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries use lowercase
ASCII trigrams and may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as syntax
from re import _parser as parser

# Alternatives are expanded up to this limit; beyond it they are treated as matching any text.
_MAX_EXPANSIONS = 8
# Java parses these differently from Python: nested character classes, intersections and \v.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v")
# With the u flag, Java case-folds letters that lowercasing keeps distinct, such as s and long s.
_UNICODE_CASE = re.compile(r"\(\?[a-z]*u")


@dataclass(frozen=True)
class Clause:
    """A Boolean clause over trigrams or nested clauses: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: frozenset["Query"]


Query = Clause | str
MATCH_ALL = Clause(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if none can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern) or _UNICODE_CASE.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _build_clause(needs_all: bool, queries: Iterable[Query]) -> Query:
    terms = set(queries)
    if MATCH_ALL in terms and not needs_all:
        return MATCH_ALL
    terms.discard(MATCH_ALL)
    return terms.pop() if len(terms) == 1 else Clause(needs_all, frozenset(terms))


def _literals_query(literals: set[str]) -> Query:
    def require_all_trigrams(text: str) -> Query:
        return _build_clause(True, (text[i : i + 3] for i in range(len(text) - 2)))

    return _build_clause(False, map(require_all_trigrams, literals))


def _sequence_query(nodes) -> Query:
    """Build a query by expanding runs of adjacent nodes into literals, within the size limit."""
    required, run_literals = [], {""}
    for opcode, operand in nodes:
        node_literals = _expand_node(opcode, operand)
        if extended := _concat_expansions(run_literals, node_literals):
            run_literals = extended
            continue
        required.append(_literals_query(run_literals))
        run_literals = node_literals or {""}
        if node_literals is None:
            required.append(_inner_query(opcode, operand))
    return _build_clause(True, [*required, _literals_query(run_literals)])


def _inner_query(opcode, operand) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _build_clause(False, map(_sequence_query, operand[1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and operand[0] > 0:
        return _sequence_query(operand[2])
    return MATCH_ALL


def _expand_node(opcode, operand) -> set[str] | None:
    """Return all lowercased strings a node can match, or None if too many or unknown."""
    if opcode is syntax.LITERAL and operand < 128:
        return {chr(operand).lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in operand)
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, operand[1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and operand[:2] == (0, 1):
        return _union_expansions([{""}, _expand_sequence(operand[2])])
    return None


def _expand_sequence(nodes) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _expand_node(*node))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes is None or suffixes is None:
        return None
    return _union_expansions(
        {prefix + suffix} for prefix, suffix in product(prefixes, suffixes)
    )


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= _MAX_EXPANSIONS else None
