"""Finds stretches of a text that repeat with a fixed period, such as a sentence pasted over and over.

Each text is read through a suffix automaton. Its suffix links form a tree in
which the way from a prefix's state to the root holds all suffixes of that
prefix. Appending a word gives this way the colour of the new position, as an
access does in a link-cut tree. The colours that it covers are the last earlier
ends of these suffixes: if the longest suffix that ended ``q`` words ago has
``q`` words or more, it is a square, and the text repeats with period ``q``
from its start. Squares with the same start and period make up one run.

The tree is cut into heavy paths. A colour always covers the upper end of a
path, so each path keeps its coloured segments on a stack.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import free_name

Run = tuple[int, int, int]
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's suffix link and longest length, and the state of each prefix."""
    link, size, after, prefixes, last = [-1], [0], [{}], [], 0
    for word in words:
        state, new = last, len(size)
        link.append(0)
        size.append(size[last] + 1)
        after.append({})
        while state >= 0 and word not in after[state]:
            after[state][word] = new
            state = link[state]
        if state >= 0:
            met = after[state][word]
            if size[met] > size[state] + 1:
                copy = len(size)
                link.append(link[met])
                size.append(size[state] + 1)
                after.append(after[met].copy())
                link[met] = copy
                while state >= 0 and after[state].get(word) == met:
                    after[state][word] = copy
                    state = link[state]
                met = copy
            link[new] = met
        prefixes.append(new)
        last = new
    return link, size, prefixes


def _tops(link: list[int], size: list[int]) -> list[int]:
    """For each state the upper end of its heavy path: every state shares the path of its child with the most descendants."""
    order = sorted(range(1, len(size)), key=size.__getitem__)
    weight, heavy, top = [1] * len(size), [0] * len(size), list(range(len(size)))
    for state in reversed(order):
        above = link[state]
        weight[above] += weight[state]
        if not heavy[above] or weight[state] > weight[heavy[above]]:
            heavy[above] = state
    for state in order:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: list[int], copies: int = 4, least: int = 6) -> list[Run]:
    """All runs (start, length, period) of at least ``least`` words and ``copies`` (two or more) periods, by start and period."""
    link, size, prefixes = _automaton(words)
    top = _tops(link, size)
    coloured: dict[int, list[tuple[int, int]]] = defaultdict(list)
    ends: dict[tuple[int, int], int] = {}
    for i, state in enumerate(prefixes):
        latest = -1
        while state:
            path, length = coloured[top[state]], size[state]
            nearest = path[-1][1] if path else latest
            common = 0
            while path and common < length:
                low, end = path[-1]
                common, period = min(low, length), i - end
                if end != latest and common >= (copies - 1) * period:
                    ends[i + 1 - common - period, period] = i + 1
                if low <= length:
                    path.pop()
            latest = nearest  # the same colour on the next path belongs to shorter suffixes
            path.append((length, i))
            state = link[top[state]]
    return sorted((start, end - start, period) for (start, period), end in ends.items() if end - start >= least)


def _stretches(words: np.ndarray, copies: int, least: int) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches that may hold runs.

    Any three neighbouring words of a run occur in it about once a period, so
    the text can be cut wherever three words occur less often in all of it.
    """
    if len(words) < max(least, copies):
        return
    code = words.astype(np.uint64)
    code = (code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + code[2:]
    _, place, times = np.unique(code, return_inverse=True, return_counts=True)
    often = times[place] >= min(copies - 1, max(least, copies) - 2)
    edges = np.flatnonzero(np.diff(often, prepend=False, append=False))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b + 2 - a >= max(least, copies):
            yield a, b + 2


def collapse(text: str | None, copies: int = 4, least: int = 6) -> tuple[list[Run], str]:
    """The runs of a text, and its words joined by single spaces, of each run only the first period."""
    words = (text or "").encode(errors="replace").split()
    numbers = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = [(a + start, length, period) for a, b in _stretches(codes, copies, least) for start, length, period in runs_of(codes[a:b].tolist(), copies, least)]
    if runs:
        runs.sort(key=lambda run: (run[0], run[2]))
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return runs, b" ".join(words).decode()


def find_runs(docs: DataFrame, text: str = "text", copies: int = 4, least: int = 6, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the columns ``runs`` and ``collapsed``, which replace columns of these names.

    A run is a stretch of at least ``least`` words (three or more) that holds its smallest
    period ``copies`` times or more (two at least) and that no neighbouring word
    continues. Words are separated by white space and compared as they are.
    ``runs`` holds (start, length, period) of each, in words counted from 0,
    by start and period. ``collapsed`` is the text's words joined by single
    spaces, without the words that any run repeats after its first period.
    Null and empty texts have no runs and collapse to ''. Each text is judged by
    itself, so repeated rows stay and get equal results.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def judge(texts: pa.Array) -> pa.Array:
        found, kept = zip(*(collapse(x.as_py(), copies, least) for x in texts)) if len(texts) else ((), ())
        flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
        rows = pa.StructArray.from_arrays([*map(pa.array, np.ascontiguousarray(flat.T))], ["start", "length", "period"])
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), pa.array(kept, pa.string())], ["runs", "collapsed"])

    found = free_name(docs, "found")
    judged = docs.withColumn(found, judge(F.col(text)))
    return judged.withColumns({runs: F.col(found)["runs"], collapsed: F.col(found)["collapsed"]}).drop(found)


def strongest(runs: Column) -> Column:
    """Of an array of runs the one with the most periods, exactly compared; the first of several, null if there is none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.reduce(runs, F.lit(None).cast(RUN), lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))
