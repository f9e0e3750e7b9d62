"""A semi-Markov conditional random field: scores whole segments of a token sequence.

A sequence is cut into single tokens outside any entity, which score 0, and entity segments, which
score the sum of their features' weights. Segments are bounded in length, so the best cut, and the
sum over all cuts that training needs, take one pass over the candidates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """Tokens ``first`` up to ``last``, exclusive, as an entity of a kind."""

    first: int
    last: int
    kind: str
    features: tuple[str, ...]


def _score(segment: Segment, weights: dict[str, float]) -> float:
    return sum(weights.get(f"{segment.kind} {x}", 0.0) for x in segment.features)


def best_segments(tokens: int, candidates: Iterable[Segment], weights: dict[str, float]) -> list[Segment]:
    """The entity segments of the best cut of ``tokens`` tokens."""
    ending = defaultdict(list)
    for segment in candidates:
        if (score := _score(segment, weights)) > 0:
            ending[segment.last].append((score, segment))
    best: list[tuple[float, Segment | None]] = [(0.0, None)]
    for k in range(1, tokens + 1):
        best.append(max([(best[k - 1][0], None), *((best[x.first][0] + score, x) for score, x in ending[k])], key=lambda x: x[0]))
    found, k = [], tokens
    while k:
        segment = best[k][1]
        if segment:
            found.append(segment)
        k = segment.first if segment else k - 1
    return found[::-1]


def _sum(logs: list[float]) -> float:
    top = max(logs)
    return top + math.log(sum(math.exp(x - top) for x in logs))


def fit(examples: list[tuple[int, list[Segment], set[tuple[int, int, str]]]], passes: int = 12, rate: float = 0.3, ridge: float = 1e-3) -> dict[str, float]:
    """Weights that make the true segments likely. An example has its number of tokens, its
    candidates and the ``(first, last, kind)`` of the true ones.

    Each step moves the weights by true less expected features, with steps that shrink as a feature
    is met more often.
    """
    weights: dict[str, float] = defaultdict(float)
    moved: dict[str, float] = defaultdict(lambda: 1.0)
    for _ in range(passes):
        for tokens, candidates, true in examples:
            scores = [_score(x, weights) for x in candidates]
            ending, starting = defaultdict(list), defaultdict(list)
            for segment, score in zip(candidates, scores, strict=True):
                ending[segment.last].append((segment.first, score))
                starting[segment.first].append((segment.last, score))
            before, after = [0.0] * (tokens + 1), [0.0] * (tokens + 1)
            for k in range(1, tokens + 1):
                before[k] = _sum([before[k - 1], *(before[a] + s for a, s in ending[k])])
            for k in range(tokens - 1, -1, -1):
                after[k] = _sum([after[k + 1], *(after[b] + s for b, s in starting[k])])
            slope: dict[str, float] = defaultdict(float)
            for segment, score in zip(candidates, scores, strict=True):
                likely = math.exp(before[segment.first] + score + after[segment.last] - before[tokens])
                off = ((segment.first, segment.last, segment.kind) in true) - likely
                if abs(off) > 1e-4:
                    for x in segment.features:
                        slope[f"{segment.kind} {x}"] += off
            for x, value in slope.items():
                moved[x] += value * value
                weights[x] += rate * (value - ridge * weights[x]) / math.sqrt(moved[x])
    return dict(weights)
