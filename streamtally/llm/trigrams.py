"""Boolean trigram queries that every match of a regular expression satisfies."""

from __future__ import annotations

from re import _parser

MAX_STRINGS = 64

# A query is a list of clauses, all of which must hold.  A clause is a set of
# alternatives, one of which must hold: a set of trigrams that all occur.
Query = list[frozenset[frozenset[str]]]


def _clause(strings: set[str]) -> frozenset[frozenset[str]] | None:
    """What a text holding one of these strings must hold; None if nothing."""
    options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    if frozenset() in options:
        return None
    return frozenset(o for o in options if not any(other < o for other in options))


def _strings(kind, value) -> set[str] | None:
    """All strings one item can match, in lower case, if they are few."""
    name = str(kind)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if name == "SUBPATTERN":
        return _product(value[3])
    if name == "BRANCH":
        found = [_product(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if name == "MAX_REPEAT" and value[1] <= 8:
        once, (low, high) = _product(value[2]), value[:2]
        if once is None:
            return None
        grown, total = {""}, {""} if low == 0 else set()
        for n in range(1, high + 1):
            grown = {a + b for a in grown for b in once}
            total |= grown if n >= low else set()
            if len(total) > MAX_STRINGS or len(grown) > MAX_STRINGS:
                return None
        return total
    return None


def _product(items) -> set[str] | None:
    joined = {""}
    for kind, value in items:
        found = _strings(kind, value)
        if found is None or len(found) * len(joined) > MAX_STRINGS:
            return None
        joined = {a + b for a in joined for b in found}
    return joined


def _clauses(items) -> Query:
    clauses, run = [], {""}
    for kind, value in items:
        found = _strings(kind, value)
        if found is not None and len(found) * len(run) <= MAX_STRINGS:
            run = {a + b for a in run for b in found}
            continue
        clauses.append(_clause(run))
        run = {""} if found is None else found
        if found is None and str(kind) == "SUBPATTERN":
            clauses += _clauses(value[3])
    clauses.append(_clause(run))
    return [c for i, c in enumerate(clauses) if c is not None and c not in clauses[:i]]


def trigram_query(pattern: str) -> Query:
    """Clauses over lower-case trigrams that hold for every text with a match.

    Runs of items with few possible strings become clauses; anything else, such
    as a repeated character class, ends a run and asks for nothing.  An empty
    result means that the pattern has no mandatory trigram.
    """
    return _clauses(_parser.parse(pattern))
