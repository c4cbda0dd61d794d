"""Stretches of text in which the same words come back again and again.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, that holds at least three periods and 24 words, and that no neighbouring
word extends. Generated and scraped texts often end in one.

The search reads words as they arrive. Whenever a block of 8, 16, 32 ... words
is complete, it becomes a catcher for the periods from its own length to just
under twice that (from 1 for blocks of 8). A later stretch that ends in the same
words as the block closes a square; comparing words outwards from there gives
the repetition it belongs to, which then grows with every further word. Any run
holds a whole block and its next repeat, so no run is missed, and each word meets
one catcher per block length, which makes the work n log n.

Defined results for unusual rows: null, empty and blank texts have no runs and
collapse to an empty text; repeated rows are judged one by one; a table without
rows gives no rows; other columns are passed through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.texts import utf8_texts

#: A run has at least so many words and so many periods. The block lengths rely on both.
LEAST_WORDS = 24
LEAST_PERIODS = 3
SHORTEST_BLOCK = 3  # as a power of two
#: Words of a long text that are read at a time, to keep temporary arrays small.
WORDS_AT_A_TIME = 1 << 16

_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it can be inverted
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0 to n of the factor and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.ones((2, max(n + 1, 2 * _powers.shape[1])), np.uint64)
        steps[:, 1:] = np.array([[_FACTOR], [_INVERSE]], np.uint64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items are equal."""
    at, size, n = 0, 32, min(len(a), len(b))
    while at < n:
        same = a[at : min(at + size, n)] == b[at : min(at + size, n)]
        if not same.all():
            return at + int(same.argmin())
        at, size = at + size, 2 * size
    return n


class RunCatcher:
    """Finds the runs of a text that is appended piece by piece."""

    def __init__(self):
        self._numbers: dict[bytes, int] = {}
        self._words = np.empty(0, np.int64)
        self._sums = np.zeros(1, np.uint64)  # of word number times inverse power, up to each place
        self._growing: list[list[int]] = []  # start, end, period of repetitions that reach the last word
        self._ended: list[tuple[int, int, int]] = []

    def append(self, words: list[bytes]) -> None:
        """Reads the next words."""
        old, n = len(self._words), len(self._words) + len(words)
        for word in dict.fromkeys(words):
            self._numbers.setdefault(word, len(self._numbers) + 1)
        new = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        power, inverse = _powers_to(n)
        sums = self._sums[-1] + np.cumsum(new.astype(np.uint64) * inverse[old:n], dtype=np.uint64)
        self._words, self._sums = np.concatenate([self._words, new]), np.concatenate([self._sums, sums])
        for run in self._growing:
            run[1] += _agree(self._words[old:], self._words[old - run[2] :])
        width = 1 << SHORTEST_BLOCK
        # The block that has just been completed, for periods shorter than itself.
        self._catch(old, n, width, 0, power)
        while 2 * width <= n:
            self._catch(old, n, width, 1, power)
            width *= 2
        self._ended += [tuple(run) for run in self._growing if run[1] < n and self._is_run(*run)]
        self._growing = [run for run in self._growing if run[1] == n]

    def _catch(self, old: int, n: int, width: int, behind: int, power: np.ndarray) -> None:
        """Squares that the new words close with the last complete block but ``behind``."""
        first = max(old + 1, width * (1 + behind))
        if first > n:
            return
        sums = self._sums
        suffixes = (sums[first : n + 1] - sums[first - width : n + 1 - width]) * power[first : n + 1]
        block = np.arange(first, n + 1) // width - behind  # its number from 1, at each word
        ends = np.arange(block[0], block[-1] + 1) * width
        blocks = (sums[ends] - sums[ends - width]) * power[ends]
        hits = np.flatnonzero(suffixes == blocks[block - block[0]])
        places, ends = hits + first, block[hits] * width
        if not behind:
            places, ends = places[places > ends], ends[places > ends]
        if len(places):
            self._merge(places, places - ends, width)

    def _merge(self, places: np.ndarray, periods: np.ndarray, width: int) -> None:
        """Grows each new square to a repetition, unless a known one explains it."""
        left = np.ones(len(places), bool)

        def explain(start: int, end: int, period: int) -> None:
            near = slice(*np.searchsorted(places, [start + period, end], "right"))
            inside = places[near] - periods[near] - width >= start
            left[near] &= ~(inside & (periods[near] % period == 0))

        for run in self._growing:
            explain(*run)
        by_period = np.flatnonzero(left)
        by_period = by_period[np.argsort(periods[by_period], kind="stable")]
        for same in np.split(by_period, np.flatnonzero(np.diff(periods[by_period])) + 1):
            for at in same:
                if left[at]:
                    left[at] = False
                    if found := self._repetition(int(places[at]), int(periods[at]), width):
                        self._growing.append(found)
                        explain(*found)

    def _repetition(self, place: int, period: int, width: int) -> list[int] | None:
        words = self._words
        start, end = place - period - width, place
        if not np.array_equal(words[start : start + width], words[end - width : end]):
            return None  # only the sums were equal
        end += _agree(words[end:], words[end - period :])
        start -= _agree(words[:start][::-1], words[: start + period][::-1])
        return [start, end, period]

    def _is_run(self, start: int, end: int, period: int) -> bool:
        return end - start >= max(LEAST_WORDS, LEAST_PERIODS * period)

    def runs(self) -> list[tuple[int, int, int]]:
        """``start, length, period`` of every run so far, in this order."""
        found = self._ended + [tuple(run) for run in self._growing if self._is_run(*run)]
        return sorted((start, end - start, period) for start, end, period in found)


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a list of words."""
    catcher = RunCatcher()
    for k in range(0, len(words), WORDS_AT_A_TIME):
        catcher.append(words[k : k + WORDS_AT_A_TIME])
    return catcher.runs()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with only the first period of every run."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _found(texts: pa.Array) -> pa.Array:
    flat, offsets, collapsed = [], [0], []
    for text in utf8_texts(texts):
        words = text.split()
        runs = runs_of(words)
        flat += runs
        offsets.append(len(flat))
        collapsed.append(collapse(words, runs))
    columns = np.array(flat, np.int64).reshape(-1, 3).T
    runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column | str) -> Column:
    """Of each text, its ``runs`` by start and period, and the text ``collapsed`` to one period of each."""
    return F.arrow_udf(_found, FOUND)(text)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often, the first one counts, then the one with
    the shorter period. Without runs the four columns that describe it are null.
    """
    best = F.array_max(
        F.transform(
            "found.runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
            ),
        )
    )
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    return (
        documents.select("doc_id", periodic_runs("text").alias("found"))
        .select("doc_id", "found", best.alias("best"))
        .select(
            "doc_id",
            F.size("found.runs").cast("long").alias("n_runs"),
            (-F.col("best.start")).alias("start"),
            F.col("best.length").alias("length"),
            (-F.col("best.period")).alias("period"),
            F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("found.runs", line), ""), 256).alias("runs_sha256"),
            F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
        )
    )
