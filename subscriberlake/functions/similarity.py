"""Jaro-Winkler string similarity (Winkler, 1990), over Unicode code points.

Spark has no built-in for it, so the score is computed in Python.  Callers
apply it to the distinct values of a column only (see ``gender``), never row
by row over a large table.
"""

from __future__ import annotations

PREFIX_WEIGHT = 0.1
MAX_PREFIX = 4
BOOST_THRESHOLD = 0.7


def jaro(a: str, b: str) -> float:
    """Jaro similarity: matches within half the longer length, minus transpositions."""
    if not a or not b:
        return 0.0
    window = max(len(a), len(b)) // 2 - 1
    window = max(window, 0)
    a_flags = [False] * len(a)
    b_flags = [False] * len(b)
    matches = 0
    for i, ch in enumerate(a):
        lo = max(0, i - window)
        hi = min(len(b), i + window + 1)
        for j in range(lo, hi):
            if not b_flags[j] and b[j] == ch:
                a_flags[i] = True
                b_flags[j] = True
                matches += 1
                break
    if matches == 0:
        return 0.0
    a_matched = [ch for ch, used in zip(a, a_flags) if used]
    b_matched = [ch for ch, used in zip(b, b_flags) if used]
    half_transpositions = sum(1 for x, y in zip(a_matched, b_matched) if x != y)
    transpositions = half_transpositions // 2
    return (matches / len(a) + matches / len(b) + (matches - transpositions) / matches) / 3.0


def jaro_winkler(a: str, b: str) -> float:
    """Jaro-Winkler similarity, boosted by a common prefix when Jaro exceeds 0.7."""
    score = jaro(a, b)
    if score > BOOST_THRESHOLD:
        prefix = 0
        for x, y in zip(a[:MAX_PREFIX], b[:MAX_PREFIX]):
            if x != y:
                break
            prefix += 1
        score += prefix * PREFIX_WEIGHT * (1.0 - score)
    return round(score, 9)


def best_match(value: str, terms: list[str]) -> tuple[int, float]:
    """Index and score of the best-scoring term; the earliest term wins ties."""
    best_index, best_score = 0, -1.0
    for index, term in enumerate(terms):
        score = jaro_winkler(value, term)
        if score > best_score:
            best_index, best_score = index, score
    return best_index, best_score
