"""Signatures whose agreement estimates the weighted Jaccard similarity of two bags.

Each element of a bag owns a Poisson process over time and weight, seeded by the element
alone.  A point counts when its weight coordinate lies below the element's weight, and it
falls on one random signature component.  A component keeps the element and time of the
earliest point it receives, so two bags agree on it with a probability equal to their
weighted Jaccard similarity.

The weight axis is cut into the levels [0, 1), [1, 2), [2, 4), [4, 8) and so on.  An
element opens only the levels its weight reaches, and a level stops as soon as its next
point comes later than every component already kept.  Large weights therefore cost no more
than small ones, and most elements of a long text draw one or two points.
"""

from __future__ import annotations

import numpy as np

from meterflow.llm.ngrams import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNIT = 2.0 ** -53


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit seeds."""
    return ((seed >> np.uint64(11)).astype(np.float64) + 1) * _UNIT


def signatures(bag: np.ndarray, element: np.ndarray, weight: np.ndarray, bags: int,
               size: int) -> np.ndarray:
    """One row of ``size`` 64-bit components for each of the bags 0 to ``bags`` - 1.

    The three arrays list the elements: their bag, their 64-bit hash and their positive
    whole weight.  An element is listed once per bag.  An empty bag's row is all zero.
    """
    earliest = np.full((bags, size), np.inf)
    levels = np.frexp(weight.astype(np.float64) - 0.5)[1].clip(0) + 1
    row = np.repeat(np.arange(len(bag)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level == 0, 1.0, 2.0 ** (level - 1))
    floor = np.where(level == 0, 0.0, width)
    seed = mix(element[row] + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
    time = np.zeros(len(row))
    owner, limit = bag[row], weight[row]
    while len(owner):
        seed = mix(seed + _STEP)
        time = time - np.log(_uniform(seed)) / (size * width)
        place = mix(seed ^ _STEP)
        counts = floor + width * _uniform(mix(place)) <= limit
        component = (place % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), owner[counts] * size + component[counts], time[counts])
        live = time < earliest.max(axis=1)[owner]
        owner, limit, seed, time = owner[live], limit[live], seed[live], time[live]
        width, floor = width[live], floor[live]
    # A point's time identifies it: two elements never draw the same one.
    return np.where(np.isinf(earliest), 0.0, earliest).view(np.uint64)
