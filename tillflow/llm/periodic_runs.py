"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with period ``q``: words ``q`` apart are the same, and neither neighbour
extends it.  Runs of at least ``SHORTEST`` words that hold their period ``LEAST_TIMES`` times are found.

For each period ``q``, the places 0, q, 2q and so on form a grid, and every run of that period has a
grid place from which on it matches the words ``q`` further.  How far such a match reaches
in both directions says where the run starts and ends.  That is answered from a sorted index of some
suffixes only: their places, taken modulo ``MODULUS``, form a difference cover, so any two places
are at most ``MODULUS - 1`` words before two indexed ones.  The words up to there are compared one by
one, and the rest is the least common prefix between two places of the index, read from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.columns import with_python_column

SHORTEST, LEAST_TIMES = 24, 3
#: Every number below MODULUS is the difference of two of these, modulo MODULUS.
COVER, MODULUS = (0, 1, 3, 9), 13
#: From one of its grid places on, every run matches at least this many words.
CERTAIN = SHORTEST // LEAST_TIMES + 1
#: Short texts are searched together, up to about this many words.
GROUP_WORDS = 1 << 17
#: Grid places that are looked at together.
GRID_PLACES = 1 << 20

FOUND = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _shifts() -> np.ndarray:
    """For two places modulo MODULUS, the words from there to the nearest pair of indexed places."""
    shifts = np.full((MODULUS, MODULUS), MODULUS)
    for i in range(MODULUS):
        for j in range(MODULUS):
            shifts[i, j] = min(k for k in range(MODULUS) if (i + k) % MODULUS in COVER and (j + k) % MODULUS in COVER)
    return shifts


SHIFTS = _shifts()


class CommonWords:
    """Counts how many words two places of a sequence have in common from there on.

    The last word must occur nowhere else.
    """

    def __init__(self, words: np.ndarray) -> None:
        size = len(words)
        # Words past the end differ from all others.
        self.words = np.concatenate([words, words.max() + 1 + np.arange(2 * MODULUS)])
        places = np.flatnonzero(np.isin(np.arange(size) % MODULUS, COVER))
        self.sample = np.full(size, -1, np.int32)
        self.sample[places] = np.arange(len(places))
        levels = self._sorted(places)
        self.rank = levels[-1]
        self.least = self._sparse_table(self._neighbours(places, levels))

    def _sorted(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the suffixes at ``places`` by their first MODULUS words, then by twice as many, until all differ."""
        columns = [self.words[places + k] for k in reversed(range(MODULUS))]
        order = np.lexsort(columns)
        changes = np.any([np.diff(column[order]) != 0 for column in columns], axis=0)
        rank = np.empty(len(places), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        levels, step = [rank], MODULUS
        while rank.max() + 1 < len(places):
            later = places + step
            inside = later < len(self.sample)
            following = np.zeros(len(places), np.int64)
            following[inside] = rank[self.sample[later[inside]]] + 1
            rank = np.unique(rank * (len(places) + 1) + following, return_inverse=True)[1]
            levels.append(rank)
            step *= 2
        return levels

    def _neighbours(self, places: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of each suffix with the next one in sorted order."""
        order = np.argsort(levels[-1])
        left, right = places[order[:-1]], places[order[1:]]
        common = np.zeros(len(left), np.int64)
        for level in reversed(range(len(levels) - 1)):
            same = levels[level][self.sample[left + common]] == levels[level][self.sample[right + common]]
            common[same] += MODULUS << level
        return common + self._compared(left + common, right + common, np.full(len(left), MODULUS))

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words of places ``i`` and ``j``, word by word, up to ``most`` (at most MODULUS)."""
        common = np.zeros(len(i), np.int64)
        alive = np.flatnonzero(most)
        for k in range(MODULUS):
            alive = alive[self.words[i[alive] + k] == self.words[j[alive] + k]]
            common[alive] += 1
            alive = alive[most[alive] > k + 1]
        return common

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        """Least values of all stretches whose length is a power of two."""
        table = [values]
        while 2 << (len(table) - 1) <= len(values):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words of each pair of different places."""
        shift = SHIFTS[i % MODULUS, j % MODULUS]
        common = self._compared(i, j, shift)
        further = np.flatnonzero(common == shift)
        a, b = (self.rank[self.sample[x[further] + shift[further]]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            common[further[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return common


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all texts' grids, some at a time."""
    most = np.where(sizes >= SHORTEST, sizes // LEAST_TIMES, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    count = (sizes[text] - 1) // period
    ends = np.cumsum(count)
    first = 0
    while first < len(text):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + GRID_PLACES, "right")))
        number, q = count[first:last], period[first:last]
        step = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        q = np.repeat(q, number)
        yield np.repeat(starts[text[first:last]], number) + step * q, q
        first = last


def _candidates(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid places that match ``CERTAIN`` words, and their periods."""
    places, periods = [], []
    padded = np.concatenate([words, -np.arange(1, CERTAIN + 1)])
    for place, period in _grid(starts, sizes):
        for k in range(CERTAIN):
            same = padded[place + k] == padded[np.minimum(place + period + k, len(padded) - 1)]
            place, period = place[same], period[same]
        places.append(place)
        periods.append(period)
    return np.concatenate([[], *places]).astype(np.int64), np.concatenate([[], *periods]).astype(np.int64)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one sequence with a different word before and after each, and where they start and how long they are."""
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    borders = max((int(text.max()) for text in texts if len(text)), default=0) + 1 + np.arange(len(texts) + 1)
    parts = [borders[:1]]
    for text, border in zip(texts, borders[1:]):
        parts += [text, [border]]
    return np.concatenate(parts).astype(np.int64), starts, sizes


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and period of every run in each text, by start and then period.  Texts are arrays of word numbers."""
    none = np.zeros((0, 3), np.int64)
    words, starts, sizes = _joined(texts)
    owner = np.searchsorted(starts, _candidates(words, starts, sizes)[0], "right") - 1
    chosen = np.unique(owner)
    found = [none] * len(texts)
    if not len(chosen):
        return found
    # Only texts that may hold a run are indexed.
    words, starts, sizes = _joined([texts[i] for i in chosen])
    place, period = _candidates(words, starts, sizes)
    after = CommonWords(words)(place, place + period)
    before = CommonWords(words[::-1])(len(words) - place, len(words) - place - period)
    start, length = place - before, before + period + after
    long = length >= np.maximum(SHORTEST, LEAST_TIMES * period)
    start, length, period = start[long], length[long], period[long]
    # A run also shows up at the multiples of its period; the smallest comes first.
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    runs = np.stack([start, length, period], axis=1)[new]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[owner]
    borders = np.searchsorted(owner, np.arange(len(chosen) + 1))
    for number, i in enumerate(chosen):
        found[i] = runs[borders[number] : borders[number + 1]]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those that repeat a run's first period, joined by spaces."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def _found(texts: list[str | None]) -> list[dict]:
    out: list[dict] = []
    group: list[list[bytes]] = []

    def search() -> None:
        numbers: dict[bytes, int] = {}
        coded = [np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64) for words in group]
        for words, runs in zip(group, find_runs(coded)):
            listed = [{"start": start, "length": length, "period": period} for start, length, period in runs.tolist()]
            out.append({"runs": listed, "collapsed": _collapsed(words, runs)})
        group.clear()

    size = 0
    for text in texts:
        # Splitting bytes knows the six ASCII spaces only.
        group.append((text or "").encode().split())
        size += len(group[-1])
        if size >= GROUP_WORDS:
            search()
            size = 0
    search()
    return out


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``periodic``: the runs of each text, and the text with each run cut to its first period.

    Words are what stands between ASCII spaces, and count from 0.  Each run has its smallest period.  The
    collapsed text joins the words that are left by single spaces.  A null text has no words.  A column
    already named ``periodic`` is replaced.
    """
    return with_python_column(docs, "periodic", FOUND, text, _found)


def run_report(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often the first one counts, then the one of smaller period.
    """
    runs = F.col("periodic.runs")
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    top = F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    told = found.select("doc_id", "periodic", top.alias("top"))
    return told.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        digest(F.array_join(F.transform(runs, line), "")).alias("runs_sha256"),
        digest(F.col("periodic.collapsed")).alias("collapsed_sha256"),
    )
