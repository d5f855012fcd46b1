"""Stretches of text that repeat themselves: every maximal run of a word pattern, from suffix trees.

Ukkonen's algorithm builds the suffix trees of the words and of their reversal. In a tree's Euler tour the
lowest common ancestor of two leaves is a range minimum, so the longest common extension of two places
takes constant time, forwards and backwards. By the runs theorem every run contains, as one period, a
longest Lyndon word at some place under one of two opposite alphabet orders. Those words are the
candidates; extended both ways, they give all runs.

Ordinary prose never reaches the trees. Inside a long enough run every three words come again several times,
so places where they don't are borders that no run crosses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import mixed
from quarry.llm.text import whole_text

_SLOT_BITS = 22


class SuffixTree:
    """Suffix tree of ``symbols`` (numbers from 1) and an end mark, built online.

    ``suffixes()`` lists the suffixes in alphabetical order; ``common(a, b)`` is the length that the suffixes
    from two different places share.
    """

    def __init__(self, symbols: np.ndarray):
        text = [*symbols.tolist(), 0]
        self.size, self.width = len(text), int(symbols.max(initial=0)) + 1
        size, width = self.size, self.width
        starts, ends, links, child = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(starts)
                    starts.append(i)
                    ends.append(size)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    reach = min(ends[below], i + 1) - starts[below]
                    if length >= reach:
                        edge += reach
                        length -= reach
                        node = below
                        continue
                    at = starts[below] + length
                    if text[at] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        length += 1
                        break
                    middle = len(starts)
                    starts += [starts[below], i]
                    ends += [at, size]
                    links += [0, 0]
                    starts[below] = at
                    child[key] = middle
                    child[middle * width + text[at]] = below
                    child[middle * width + symbol] = middle + 1
                    if unlinked:
                        links[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._keys = np.fromiter(child.keys(), np.int64, len(child))
        self._below = np.fromiter(child.values(), np.int64, len(child))
        self._lengths = (np.array(ends) - np.array(starts)).tolist()
        order, shared = self._tour(falling=False)
        self.rank = np.empty(size, np.int64)
        self.rank[order] = np.arange(size)
        self._least = [shared]
        while len(self._least[-1]) > 1 << len(self._least) - 1:
            last, by = self._least[-1], 1 << len(self._least) - 1
            self._least.append(np.minimum(last[:-by], last[by:]))

    def _tour(self, falling: bool) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in alphabetical order, and how much each shares with the one before it.

        ``falling`` turns the alphabet around; the end mark stays the smallest.
        """
        node, symbol = np.divmod(self._keys, self.width)
        if falling:
            symbol = np.where(symbol, self.width - symbol, 0)
        order = np.argsort(node * self.width + (self.width - symbol))
        node, below = node[order], self._below[order]
        count = len(self._lengths)
        bounds = np.searchsorted(node, np.arange(count + 1)).tolist()
        parent, first = np.zeros(count, np.int64), np.zeros(count, bool)
        parent[below] = node
        first[below[np.append(node[1:] != node[:-1], True)]] = True
        parent, first, below, lengths = parent.tolist(), first.tolist(), below.tolist(), self._lengths
        depth, leaves, shared, least = [0] * count, [], [], 0
        stack = below[bounds[0]:bounds[1]]
        while stack:
            at = stack.pop()
            above = depth[parent[at]]
            if not first[at]:
                least = above
            depth[at] = above + lengths[at]
            if bounds[at] == bounds[at + 1]:
                leaves.append(depth[at])
                shared.append(least)
            else:
                stack += below[bounds[at]:bounds[at + 1]]
        return self.size - np.array(leaves), np.array(shared, np.int32)

    def falling_rank(self) -> np.ndarray:
        rank = np.empty(self.size, np.int64)
        rank[self._tour(falling=True)[0]] = np.arange(self.size)
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for one in np.unique(level):
            own = level == one
            least = self._least[one]
            found[own] = np.minimum(least[low[own] + 1], least[high[own] - (1 << one) + 1])
        return found


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last, the next one with a smaller rank: where its longest Lyndon word ends."""
    values, found, stack = rank.tolist(), [0] * (len(rank) - 1), [len(rank) - 1]
    for i in range(len(rank) - 2, -1, -1):
        while values[stack[-1]] > values[i]:
            stack.pop()
        found[i] = stack[-1]
        stack.append(i)
    return np.array(found, np.int64)


def runs_of(symbols: np.ndarray, min_words: int = 6, min_periods: int = 4) -> np.ndarray:
    """Rows of ``start, length, period``, in that order: all runs of at least that many words and periods (2 or more)."""
    size = len(symbols)
    if size < max(min_words, min_periods):
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    tree, reverse = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (tree.rank, tree.falling_rank()):
        a = np.arange(size)
        b = next_smaller(rank)
        start, end = a - reverse.common(size - a, size - b), b + tree.common(a, b)
        fits = end - start >= np.maximum(min_words, min_periods * (b - a))
        found.append(np.column_stack([start, end - start, b - a])[fits])
    return np.unique(np.concatenate(found), axis=0)


def stretches(words: np.ndarray, texts: np.ndarray, min_words: int, min_periods: int) -> list[np.ndarray]:
    """The places of all parts of the texts that can hold runs; every run lies within one part.

    ``texts`` tells which text a word is in. Three words of a run come again with every further period that has room
    for them. Counting them by hash slot can only find too many, which keeps a part for nothing.
    """
    again = min((max(min_words, min_periods * period) - 2) // period for period in range(1, min_words + 1))
    places, part = np.arange(len(words)), texts
    for _ in range(3):
        own = words[places].astype(np.uint64)
        triples = mixed(mixed(mixed(own[:-2] + (part[:-2].astype(np.uint64) << np.uint64(32))) + own[1:-1]) + own[2:])
        slots = (triples >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        whole = part[:-2] == part[2:]
        good = whole & (np.bincount(slots[whole], minlength=1 << _SLOT_BITS)[slots] >= again)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], good, [False]])))
        first, sizes = edges[::2], edges[1::2] + 2 - edges[::2]
        first, sizes = first[sizes >= min_words], sizes[sizes >= min_words]
        part = np.repeat(np.arange(len(first)), sizes)
        before = np.cumsum(sizes) - sizes
        places = places[np.arange(sizes.sum()) + np.repeat(first - before, sizes)]
    return np.split(places, before[1:]) if len(places) else []


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
                  min_periods: int = 4) -> DataFrame:
    """One row per document: ``<id_col>, n_words, runs, collapsed``.

    ``runs`` lists every stretch of words with a smallest period that has at least ``min_words`` (3 or more) words and
    ``min_periods`` (2 or more) periods and can't be extended, as ``start, length, period`` in words from 0, in that order. ``collapsed`` is
    the text with only the first period of each run, its words joined by one space. Words end at ASCII white space
    and compare exactly. NULL, empty and blank texts have no words and no runs. Repeated rows are treated
    alike; other columns are ignored; an empty table gives an empty result. A worker's memory grows with
    the longest repetitive stretch of one document, about 600 bytes a word.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                rows = batch.slice(begin, 512)
                texts = [text.as_py().split() for text in rows.column(1)]
                numbers, sizes = _Numbers(), np.array([len(t) for t in texts])
                words = np.fromiter((numbers[w] for text in texts for w in text), np.int64, sizes.sum())
                text_of, starts = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
                found: dict[int, list[np.ndarray]] = {}
                for places in stretches(words, text_of, min_words, min_periods):
                    runs = runs_of(words[places], min_words, min_periods)
                    if len(runs):
                        text = int(text_of[places[0]])
                        runs[:, 0] += places[0] - starts[text]
                        found.setdefault(text, []).append(runs)
                listed = [[]] * len(texts)
                for text, parts in found.items():
                    runs = np.concatenate(parts)
                    change = np.zeros(sizes[text] + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    texts[text] = [texts[text][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    listed[text] = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), pa.array(listed, pa.list_(run)),
                     pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
            .mapInArrow(searched, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("id", id_col))


def run_digests(runs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of ``periodic_runs``: the number of runs, the one with the most periods, and digests.

    Of equal numbers of periods the first start, then the smallest period wins; without runs it is NULL.
    ``runs_sha256`` covers every run as a line ``start,length,period``; ``collapsed_sha256`` the collapsed text.
    """
    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), stronger)
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (runs.withColumn("best", best)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
