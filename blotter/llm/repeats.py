"""Periodic runs of words: passages that repeat the same words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that is at least :data:`LEAST_REPEATS` periods and :data:`LEAST_WORDS` words
long and can't be extended on either side. All runs are found, by two ideas:

- Any run of period ``q`` covers a place ``i`` of the grid ``0, 3q, 6q, ...``
  together with ``i + q``. So few pairs of places have to be tried: about as many as
  there are words, times the logarithm of the longest period.
- From such a pair, the run reaches as far as the words at ``i`` and at ``i + q``
  agree, forwards and backwards. :class:`Extensions` answers that for any pair in a
  few steps, however long the run is.

Texts are searched many at a time, with a word of its own between any two of them.
Memory grows with their words, about 200 bytes for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import add_from_text

LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Words that are searched at a time; a longer text is searched alone.
WORDS_AT_ONCE = 200_000

# A difference cover: any two places get to places with these remainders, modulo
# COVER, by the same number of steps.
COVER = 7
REMAINDERS = np.array([0, 1, 3])

_STEPS = np.array([
    [min(d for d in range(COVER) if {(i + d) % COVER, (j + d) % COVER} <= set(REMAINDERS.tolist())) for j in range(COVER)]
    for i in range(COVER)
])
_SLOT = np.zeros(COVER, np.int64)
_SLOT[REMAINDERS] = np.arange(len(REMAINDERS))


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Number of each row in the order of its keys, the last one first; equal rows share one."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class Extensions:
    """How many words agree from two places on.

    Only suffixes that start at the places of a difference cover are sorted. A
    question compares words until both places are in the cover; what is left is the
    least common prefix between two sorted suffixes, from a table of range minima.
    The last word must occur nowhere else.
    """

    def __init__(self, words: np.ndarray) -> None:
        blocks = len(words) // COVER + 1
        self.words = np.concatenate([words, np.full(3 * COVER, -1)])
        places = (np.arange(blocks)[:, None] * COVER + REMAINDERS).ravel()
        places = places[places < len(words)]
        # Each suffix is first told by its first COVER words, then by twice as many.
        names = _ranks(*[self.words[places + k] for k in reversed(range(COVER))])
        levels = [names]
        while names.max() + 1 < len(names):
            step = len(REMAINDERS) << (len(levels) - 1)
            later = np.zeros_like(names)
            later[:-step] = names[step:] + 1
            names = _ranks(names * (len(names) + 1) + later)
            levels.append(names)
        self.rank = names
        order = np.argsort(names, kind="stable")
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 2, -1, -1):
            same = levels[k][a] == levels[k][b]
            common += same * (COVER << k)
            a += same * (len(REMAINDERS) << k)
            b += same * (len(REMAINDERS) << k)
        common += self._compared(places[a], places[b], np.full(len(a), COVER))
        self.minima = [common]
        while 2 << (len(self.minima) - 1) <= len(common):
            half = 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from i and j on, compared one by one up to ``most``."""
        agree = np.zeros(len(i), np.int64)
        left = np.arange(len(i))
        for k in range(int(most.max(initial=0))):
            left = left[(most[left] > k)]
            left = left[self.words[i[left] + k] == self.words[j[left] + k]]
            agree[left] += 1
        return agree

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For places i and j, never equal, the number of agreeing words."""
        steps = _STEPS[i % COVER, j % COVER]
        agree = self._compared(i, j, steps)
        on = np.flatnonzero(agree == steps)
        a, b = (self._rank_at(x[on] + steps[on]) for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        least = np.empty(len(on), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            least[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        agree[on] += least
        return agree

    def _rank_at(self, places: np.ndarray) -> np.ndarray:
        return self.rank[places // COVER * len(REMAINDERS) + _SLOT[places % COVER]]


def _grid(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places i of every period's grid, and the periods, where the words at i and
    i + period are equal."""
    stride, size = LEAST_REPEATS - 1, len(words)
    few = min(longest, int(np.sqrt(size / stride)) + 1)
    places, periods = [], []
    # Short periods have many places, long ones few: take the one by period, the other by place.
    for q in range(1, few + 1):
        at = np.flatnonzero(words[: size - q : stride * q] == words[q :: stride * q]) * (stride * q)
        places.append(at)
        periods.append(np.full(len(at), q))
    for k in range(size // (stride * (few + 1)) + 1):
        q = np.arange(few + 1, min(longest, (size - 1) // (stride * k + 1)) + 1)
        q = q[words[stride * k * q] == words[(stride * k + 1) * q]]
        places.append(stride * k * q)
        periods.append(q)
    return np.concatenate(places), np.concatenate(periods)


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` are numbers; the first and the last one must occur nowhere else.
    ``longest`` is the longest period to look for.
    """
    i, q = _grid(words, longest)
    if not len(i):
        return np.empty((0, 3), np.int64)
    end = i + q + Extensions(words)(i, i + q)
    # Backwards from the words before: their places in the reversed sequence.
    start = i - Extensions(words[::-1])(len(words) - i, len(words) - i - q)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q)
    start, end, q = start[long], end[long], q[long]
    # A run is also found by multiples of its period; the smallest one counts.
    order = np.lexsort((q, end, start))
    start, end, q = start[order], end[order], q[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    found = np.stack([start, end - start, q], axis=1)[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


class _Numbers(dict):
    """A number for every distinct word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _search(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions."""
    numbers = _Numbers()
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes
    words = np.full(int(sizes.sum()) + len(texts) + 1, -1)
    for at, text in zip(starts, texts, strict=True):
        words[at : at + len(text)] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
    marks = np.flatnonzero(words < 0)
    words[marks] = len(numbers) + np.arange(len(marks))
    runs = runs_of(words, int(sizes.max()) // LEAST_REPEATS)

    # Words after the first period of any run are repetitions.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    collapsed = [
        b" ".join(text if low == high else [w for w, r in zip(text, repeated[at:], strict=False) if not r])
        for at, text, low, high in zip(starts, texts, bounds[:-1], bounds[1:], strict=True)
    ]
    own = runs[:, 0] - np.repeat(starts, np.diff(bounds))
    fields = {"start": own, "length": runs[:, 1], "period": runs[:, 2]}
    entries = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries), pa.array(collapsed, pa.binary()).cast(pa.string())


def _searched(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
    for batch in batches:
        first, held, size = 0, [], 0
        for row, text in enumerate(batch.column(batch.num_columns - 1)):
            words = (text.as_py() or "").encode().split()
            if held and size + len(words) > WORDS_AT_ONCE:
                yield batch.slice(first, len(held)), list(_search(held))
                first, held, size = row, [], 0
            held.append(words)
            size += len(words)
        if held:
            yield batch.slice(first, len(held)), list(_search(held))


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` added.

    ``runs`` lists each run of the text's words (start, length, period), by start and
    period; words are separated by ASCII white space and numbered from 0.
    ``collapsed`` is the text with each run reduced to its first period, its words
    separated by one space. A text that is NULL or has no words has no runs and
    collapses to the empty text. Existing columns of these names are replaced.
    """
    runs = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return add_from_text(docs, text_col, runs, _searched)


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document of :func:`find_runs`: how many runs it has, the one with the most
    repetitions (ties: the first, then the shortest period), and checksums of all runs
    and of the collapsed text."""
    # Lengths over periods compare exactly by their whole part and the rest's share:
    # two unequal fractions with periods below 2**26 differ by more than a double's error.
    exact = F.transform("runs", lambda r: F.struct(
        -F.floor(r["length"] / r["period"]),
        -(r["length"] % r["period"]) / r["period"],
        r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"),
    ))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = found.select("*", F.array_min(exact).alias("_most"))
    return most.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("_most")[c].alias(c) for c in ("start", "length", "period")],
        F.expr("_most.length * 1000 div _most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
