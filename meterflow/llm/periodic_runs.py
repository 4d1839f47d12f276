"""Find stretches of words that repeat themselves, such as boilerplate stuck in a loop.

A run is a stretch with period ``q``: words ``q`` apart are equal, and no neighbouring word
continues the pattern.  The words' suffixes are sorted, with the length of the common prefix
(LCP) of each two neighbours.  Where a run of period ``q`` ends, the last two periods start two
suffixes whose common prefix is exactly ``q`` words.  Such a pair lies on both sides of a
boundary in the sorted order whose LCP is ``q``.  So each boundary's smaller side is searched:
for suffix ``i``, the rank of ``i + q`` or ``i - q`` tells whether it lies on the other side.
Each square found is extended to the left to the start of its run.

Only arrays are used, no tree, and all texts of a chunk are searched together.  The work grows
with n log n in a text's number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.ngrams import chunks

MIN_WORDS = 6
MIN_PERIODS = 4
_WORD = re.compile("[^\x20\x09-\x0d]+")
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sort_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and each one's place in it; every text's lie together.

    Each text must end in a word that occurs nowhere else.  Suffixes are told apart by their
    first word, then the first two, four and so on; only those still tied are sorted again.
    """
    total = len(words)
    first = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(first, kind="stable")
    opens = np.ones(total, bool)
    opens[1:] = first[order][1:] != first[order][:-1]
    rank = np.empty(total, np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(total), 0))
    step = 1
    while True:
        tied = np.flatnonzero(~opens | ~np.append(opens[1:], True))
        if not len(tied):
            return order, rank
        members = order[tied]
        pair = rank[members] * total + rank[members + step]
        by_pair = np.argsort(pair, kind="stable")
        pair = pair[by_pair]
        order[tied] = members[by_pair]
        new = np.append(True, pair[1:] != pair[:-1])
        opens[tied] = new
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        step *= 2


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """For each place in the order, the words that its suffix shares with the one before it."""
    shared = [0] * len(words)
    length = 0
    for i, place in enumerate(rank):
        if place:
            other = order[place - 1]
            while words[i + length] == words[other + length]:
                length += 1
            shared[place] = length
            if length:
                length -= 1
    return shared


def _reach(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How far the suffixes on both sides of each boundary share at least as much as the boundary."""
    left, right = [0] * len(shared), [len(shared)] * len(shared)
    open_: list[int] = []
    for place, length in enumerate(shared):
        while open_ and shared[open_[-1]] >= length:
            right[open_.pop()] = place
        if open_:
            left[place] = open_[-1]
        open_.append(place)
    return np.array(left), np.array(right)


def squares(words: np.ndarray, text: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of all squares that the following word does not continue.

    ``longest`` is the longest period to look for in each text.
    """
    order, rank = sort_suffixes(words, text)
    shared = common_prefixes(words.tolist(), order.tolist(), rank.tolist())
    left, right = _reach(shared)
    period = np.array(shared)
    at = np.flatnonzero((period > 0) & (period <= longest[text[order]]))
    left, right, period = left[at], right[at], period[at]
    small_left = at - left <= right - at
    begin, size = np.where(small_left, left, at), np.where(small_left, at - left, right - at)
    far_begin, far_end = np.where(small_left, at, left), np.where(small_left, right, at)
    owner = np.repeat(np.arange(len(at)), size)
    suffix = order[np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + begin[owner]]
    period = period[owner]

    def across(other: np.ndarray) -> np.ndarray:
        place = rank[np.clip(other, 0, len(words) - 1)]
        return (other >= 0) & (other < len(words)) & (place >= far_begin[owner]) & (place < far_end[owner])

    ahead, behind = across(suffix + period), across(suffix - period)
    return (np.concatenate([suffix[ahead], (suffix - period)[behind]]),
            np.concatenate([period[ahead], period[behind]]))


def _run_start(words: np.ndarray, place: int, period: int) -> int:
    """The first word of the run that ``place`` lies in."""
    width = 64
    while place:
        low = max(0, place - width)
        breaks = np.flatnonzero(words[low:place] != words[low + period:place + period])
        if len(breaks):
            return low + int(breaks[-1]) + 1
        place, width = low, 2 * width
    return 0


def find_runs(texts: list[list[str]], min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> list[list[tuple[int, int, int]]]:
    """Each text's runs as (start, length, period), by start and period; ``texts`` are lists of words."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths + 1) - 1
    codes, known = pd.factorize(np.array([w for t in texts for w in (*t, None)], object), use_na_sentinel=True)
    codes[ends] = len(known) + np.arange(len(texts))
    text = np.repeat(np.arange(len(texts)), lengths + 1)
    start, period = squares(codes, text, lengths // min_periods)

    # A run has room for all its periods and keeps its pattern from the first one on.
    first = np.maximum(start - (min_periods - 2) * period, 0)
    likely = ((start - first == (min_periods - 2) * period) & (text[first] == text[start])
              & (codes[first] == codes[first + period]))
    start, period = start[likely], period[likely]
    end = start + 2 * period
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found: list[tuple[int, int]] = []
    last = -1
    for i in np.lexsort((period, end)).tolist():
        stop, q = int(end[i]), int(period[i])
        if stop != last:
            found, last = [], stop
        # The same run shows up again with multiples of its period.
        if any(q % shorter == 0 and stop - 2 * q >= opened for shorter, opened in found):
            continue
        opened = _run_start(codes, stop - 2 * q, q)
        if stop - opened >= max(min_words, min_periods * q):
            found.append((q, opened))
            number = int(text[opened])
            runs[number].append((opened - int(ends[number] - lengths[number]), stop - opened, q))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, with each run cut down to its first period."""
    if not runs:
        return " ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(keep)])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in chunks(batch.column(1)):
            words = [_WORD.findall(t) for t in texts]
            runs = find_runs(words)
            offsets = np.cumsum([0] + [len(r) for r in runs], dtype=np.int32)
            flat = np.array([run for r in runs for run in r], np.int64).reshape(-1, 3)
            items = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.ListArray.from_arrays(pa.array(offsets), items),
                 pa.array(map(collapse, words, runs), pa.string())], names=["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, runs, collapsed): the runs of every text, and the text with each run's repeats removed.

    A run has at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods, and the shortest period that
    fits.  Words are separated by ASCII white space and numbered from 0.  ``runs`` lists (start,
    length, period) by start, then period.  ``collapsed`` is the remaining words joined by single
    spaces.  A null or empty text has no runs and comes back empty.  Every row gives one row, repeated
    ones too; other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_search, f"id {kind}, runs array<struct<start bigint, length bigint, period bigint>>, "
                                 "collapsed string")
            .withColumnRenamed("id", id_column))
