"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are the same.
Runs are read off a suffix automaton, whose states stand for the phrases of
the text. Appending a word ends all phrases on one path of the automaton's
suffix links, and each piece of that path remembers where its phrases ended
last. A phrase that is at least as long as the distance between its last and
its new end repeats without a gap, a square; the longest such phrase also says
where the run began, and the last word at which it shows where the run ends.

The paths are walked as in a link-cut tree: the link tree is cut into heavy
paths, and every path is kept as pieces of equal last end, so that an append
replaces the pieces at the top of few paths.

Building the automaton costs much more than reading words. Places where
short phrases do not come again soon enough for a run are set aside first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.words import utf8

_BATCH_WORDS = 1 << 20
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class SuffixAutomaton:
    """States for the phrases of a word sequence: suffix link and longest length of each, and the state of each prefix."""

    def __init__(self, words: list[int]):
        self.link, self.length, self.prefixes = [-1], [0], []
        following: list[dict[int, int]] = [{}]
        last = 0
        for number, word in enumerate(words, 1):
            state = len(self.link)
            self.length.append(number)
            self.link.append(0)
            following.append({})
            at = last
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = self.link[at]
            if at >= 0:
                known = following[at][word]
                if self.length[at] + 1 == self.length[known]:
                    self.link[state] = known
                else:  # only the shorter phrases of the known state end here too: they get a state of their own
                    split = len(self.link)
                    self.length.append(self.length[at] + 1)
                    self.link.append(self.link[known])
                    following.append(following[known].copy())
                    self.link[known] = self.link[state] = split
                    while at >= 0 and following[at].get(word) == known:
                        following[at][word] = split
                        at = self.link[at]
            self.prefixes.append(state)
            last = state

    def heavy_paths(self) -> list[int]:
        """For each state, the top state of its heavy path in the tree of suffix links."""
        by_length = np.argsort(self.length, kind="stable").tolist()
        size, heavy, top = [1] * len(self.link), [-1] * len(self.link), [0] * len(self.link)
        for state in reversed(by_length[1:]):
            up = self.link[state]
            size[up] += size[state]
            if heavy[up] < 0 or size[state] > size[heavy[up]]:
                heavy[up] = state
        for state in by_length[1:]:
            up = self.link[state]
            top[state] = top[up] if heavy[up] == state else state
        return top


def periodic_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with at least two periods, in order; the period is the smallest one."""
    automaton = SuffixAutomaton(words)
    link, length, top = automaton.link, automaton.length, automaton.heavy_paths()
    pieces: dict[int, list[tuple[int, int]]] = {}  # by heavy path: (longest phrase, last end) of each piece, the shortest on top
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.prefixes):
        below = -1  # the latest end on the path below; a piece further up with the same end has shorter phrases
        while state > 0:
            path, reach = pieces.setdefault(top[state], []), length[state]
            latest = path[-1][1] if path else below
            while path:
                longest, before = path[-1]
                phrase = min(longest, reach)
                if below < before and end - before <= phrase:
                    ends[end - before, before - phrase + 1] = end + 1
                if longest > reach:
                    break
                path.pop()
                if longest == reach:
                    break
            path.append((reach, end))
            below = latest
            state = link[top[state]]
    return sorted((start, end - start, period) for (period, start), end in ends.items())


def promising_stretches(words: np.ndarray, starts: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Disjoint stretches (first word, one past the last) that hold every run of the given size with room around it.

    ``words`` joins several texts, which begin at ``starts``. In a run of
    period q, each phrase of up to three words after the first q words was
    there at most q words before. So for the periods from each power of two to
    the next, a stretch counts where that holds for as many phrases in a row as
    the smallest run has.
    """

    def after_first(low: int, high: int) -> int:
        """Words that the smallest run with a period from low to high has after its first period."""
        turn = least_words // least_periods
        return min(max(least_words, least_periods * q) - q for q in {low, high, min(max(turn, low), high), min(max(turn + 1, low), high)})

    size = min(len(_FACTORS), after_first(1, least_words))
    if len(words) < least_words:
        return []
    number = len(words) - size + 1
    phrases = sum((words[k : k + number] * _FACTORS[k] for k in range(1, size)), words[:number] * _FACTORS[0])
    order = np.argsort(phrases, kind="stable")
    back = np.full(number, len(words))
    again = np.flatnonzero(phrases[order[1:]] == phrases[order[:-1]])
    back[order[again + 1]] = order[again + 1] - order[again]
    found, low = [], 1
    while low * least_periods <= len(words):
        high = 2 * low - 1
        near = np.flatnonzero(np.diff(np.concatenate(([False], back <= high, [False])).astype(np.int8)))
        first, last = near[::2], near[1::2]
        enough = last - first >= after_first(low, high) - size + 1
        found += zip((first[enough] - high).tolist(), (last[enough] + size - 1).tolist())
        low *= 2
    joined: list[list[int]] = []
    for a, b in sorted(found):
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b])
    bounds = [*starts.tolist(), len(words)]
    out = []
    for a, b in joined:  # a stretch ends with its text
        for k in range(int(np.searchsorted(starts, max(a, 0), "right")) - 1, len(starts)):
            if bounds[k] >= b:
                break
            if max(a, bounds[k]) < min(b, bounds[k + 1]):
                out.append((max(a, bounds[k]), min(b, bounds[k + 1])))
    return out


def runs_of(texts: list[list[bytes]], least_words: int, least_periods: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of each text's runs, ordered by start and period."""
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64).astype(np.uint64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for first, last in promising_stretches(hashes, starts, least_words, least_periods):
        k = int(np.searchsorted(starts, first, "right")) - 1
        shift, numbers = first - int(starts[k]), {}
        words = [numbers.setdefault(w, len(numbers)) for w in texts[k][shift : shift + last - first]]
        found[k] += [
            (shift + start, length, period)
            for start, length, period in periodic_runs(words)
            if length >= max(least_words, least_periods * period)
        ]
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def find_repeating_runs(docs: DataFrame, text_col: str = "text", least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """Add runs (start, length, period in words) and collapsed (the text with one period of each run) to every document.

    Words stand between ASCII white space and are compared exactly. A run has
    at least ``least_words`` words and ``least_periods`` (2 or more) times its
    smallest period, and no neighbouring word goes on with it. Collapsed texts
    have single spaces. Missing and empty texts have no runs and an empty
    collapsed text. Columns of these names are replaced, others kept; an empty
    table gives an empty result.
    """
    if least_periods < 2:
        raise ValueError("a run repeats at least once: least_periods must be 2 or more")

    @F.pandas_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed, waiting, size = [], [], [], 0
            for number, text in enumerate(batch, 1):
                waiting.append(utf8(text).split())
                size += len(waiting[-1])
                if size >= _BATCH_WORDS or number == len(batch):
                    found = runs_of(waiting, least_words, least_periods)
                    collapsed += [without_repeats(w, r).decode("utf-8", "surrogatepass") for w, r in zip(waiting, found)]
                    runs += [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in found]
                    waiting, size = [], 0
            yield pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    docs = docs.drop("runs", "collapsed").withColumn("_found", find(F.col(text_col)))
    return docs.select("*", "_found.*").drop("_found")


def strongest_run() -> Column:
    """The run of ``runs`` with the most periods, then the smallest start and period; null without runs."""
    more = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"]))
    return F.array_min(more)


def repeating_runs_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of runs, its strongest run, and hashes of all runs and of the collapsed text."""
    found = find_repeating_runs(docs.select(id_col, text_col), text_col).withColumn("_top", strongest_run())
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"_top.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
