"""Benchmark passages in documents, found by greedy string tiling.

Words that a document shares with the benchmark seed the search: where ``min_match`` words in a
row occur in a benchmark item, the two are tiled. Tiling marks the longest run of words common
to both that is not marked yet, found by comparing rolling (Karp-Rabin) hashes of all windows of
a length, and repeats until no run of ``min_match`` words is left. The share of an item's words
under tiles is its coverage. Order does not matter, so an item whose sentences were moved around
is still covered.

Case and punctuation are ignored. Items and texts of fewer than ``min_match`` words, null or
empty ones among them, match nothing; an empty benchmark leaves every document clean. Equal items
are each reported. Rows are independent, so repeated rows get equal results.

The benchmark goes to the tasks in blocks of about ``block_words`` words, by which a task's memory
is bounded. Documents are read once for each block; between blocks they are written below the
shared folder.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefolio.llm.columns import bound_batches
from lakefolio.session import new_run_dir

WORD = re.compile(r"[^\W_]+")
BASE = np.uint64(0x9E3779B97F4A7C15)
MARKED = -1


def windows(tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and rolling hashes of all windows of ``size`` tokens without a marked one."""
    n = len(tokens) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, power, done = np.zeros(n, np.uint64), np.uint64(1), 0
    spread = (tokens.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(32)
    # a window's hash is put together from those of windows whose lengths are powers of two
    piece, width, step = spread, 1, BASE
    with np.errstate(over="ignore"):
        while done < size:
            if size & width:
                hashes += piece[done:done + n] * power
                power *= step
                done += width
            if done < size:
                piece = piece[:-width] + piece[width:] * step
                width, step = 2 * width, step * step
    free = np.concatenate([[0], np.cumsum(tokens == MARKED)])
    start = np.flatnonzero(free[size:] == free[:-size])
    return start, hashes[start]


def tile(item: np.ndarray, text: np.ndarray, min_match: int) -> int:
    """Words of ``item`` that greedy tiling covers with runs of at least ``min_match`` words of ``text``."""
    item, text, covered = item.copy(), text.copy(), 0

    def common(size: int) -> bool:
        return bool(np.isin(windows(item, size)[1], windows(text, size)[1]).any())

    longest = len(item)
    while True:
        low, high = min_match - 1, longest
        while low < high:  # a common run of some length has common runs of every shorter one
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        if low < min_match:
            return covered
        longest = low
        places: dict[int, list[int]] = {}
        at, keys = windows(item, longest)
        in_text, text_keys = windows(text, longest)
        wanted = np.isin(text_keys, keys)
        for place, key in zip(in_text[wanted][::-1].tolist(), text_keys[wanted][::-1].tolist()):
            places.setdefault(key, []).append(place)
        before = covered
        for start, key in zip(at.tolist(), keys.tolist()):
            own = item[start:start + longest]
            while places.get(key) and (own != MARKED).all():
                place = places[key].pop()
                if np.array_equal(own, text[place:place + longest]):
                    own[:] = text[place:place + longest] = MARKED
                    covered += longest
        if covered == before:  # equal hashes of unequal runs
            longest -= 1


class WordNumbers(dict):
    """Numbers of benchmark words by white-space token as it stands in a text, ``be,`` like ``be``.

    A token that holds no word or several gets a number below ``MARKED``, listed in ``several``.
    """

    MOST = 100_000

    def __init__(self, words: dict[str, int]):
        super().__init__()
        self.words, self.several = words, {}

    def __missing__(self, token: str) -> int:
        found = tuple(self.words.get(w, MARKED) for w in WORD.findall(token))
        if len(found) == 1:
            number = found[0]
        else:
            number = MARKED - 1 - len(self.several)
            self.several[number] = found
        self[token] = number
        return number

    def tokens(self, text: str) -> np.ndarray:
        if len(self) > self.MOST:
            self.clear()
            self.several.clear()
        numbers = np.array(list(map(self.__getitem__, text.lower().split())), np.int64)
        if len(numbers) and numbers.min() < MARKED:
            numbers = np.array([n for k in numbers.tolist() for n in (self.several[k] if k < MARKED else (k,))], np.int64)
        return numbers


class Benchmark:
    """Benchmark items as word numbers, with an index of their runs of ``min_match`` words."""

    def __init__(self, items: list[tuple[object, str]], min_match: int):
        self.words: dict[str, int] = {}
        self.min_match, self.names, self.items = min_match, [], []
        keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for name, text in items:
            tokens = np.array([self.words.setdefault(w, len(self.words)) for w in WORD.findall((text or "").lower())], np.int64)
            if len(tokens) >= min_match:
                seeds = np.unique(windows(tokens, min_match)[1])
                keys.append(seeds)
                owners.append(np.full(len(seeds), len(self.items)))
                self.names.append(name)
                self.items.append(tokens)
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.numbers = WordNumbers(self.words)

    def leaks(self, text: str | None, min_coverage: float) -> list[tuple[object, float]]:
        """Items covered by a text at ``min_coverage`` or more, with their coverage."""
        tokens = self.numbers.tokens(text or "")
        if b"\1" * self.min_match not in (tokens != MARKED).tobytes():
            return []  # nowhere are that many benchmark words in a row
        start, keys = windows(tokens, self.min_match)
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        shared = first < last
        if not shared.any():
            return []
        # only the words under shared seeds can be tiled; a marked word parts what was apart
        near = np.zeros(len(tokens) + 1, bool)
        for k in range(self.min_match):
            near[start[shared] + k] = True
        keep = near.copy()
        keep[1:] |= near[:-1]
        part = np.where(near, np.append(tokens, MARKED), MARKED)[keep]
        spans = {(a, b) for a, b in zip(first[shared].tolist(), last[shared].tolist())}
        found = []
        for i in sorted({int(o) for a, b in spans for o in self.owners[a:b]}):
            coverage = tile(self.items[i], part, self.min_match) / len(self.items[i])
            if coverage >= min_coverage:
                found.append((self.names[i], coverage))
        return found


@lru_cache(maxsize=2)
def _indexed(items: tuple[tuple[object, str], ...], min_match: int) -> Benchmark:
    return Benchmark(list(items), min_match)


def _finder(items: Broadcast, kind: T.DataType, min_match: int, min_coverage: float) -> Callable[[Column], Column]:
    @F.pandas_udf(kind)
    def leaks(texts: pd.Series) -> pd.Series:
        index = _indexed(items.value, min_match)
        return pd.Series([[{"item": i, "coverage": c} for i, c in index.leaks(t, min_coverage)] for t in texts], dtype=object)
    # Spark would run a deterministic function again for a filter on its result
    return leaks.asNondeterministic()


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", min_match: int = 5, min_coverage: float = 0.5,
               block_words: int = 2_000_000) -> DataFrame:
    """Add ``leaks``: the benchmark items each text holds, as ``array<struct<item, coverage>>``."""
    bound_batches(docs.sparkSession)
    kind = T.ArrayType(T.StructType([T.StructField("item", benchmark.schema[item].dataType),
                                     T.StructField("coverage", T.DoubleType())]))
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where(F.length("text") > 0)
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_words))
    carried = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "leaks"]
    marked = docs.select(*carried, F.array().cast(kind).alias("leaks"))
    work = new_run_dir(docs.sparkSession, "decontaminate") if blocks > 1 else None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        content = tuple(sorted(((r[0], r[1]) for r in own.collect()), key=lambda r: (r[0] is None, r[0], r[1])))
        found = _finder(docs.sparkSession.sparkContext.broadcast(content), kind, min_match, min_coverage)(F.col(text))
        marked = marked.withColumn("leaks", F.concat("leaks", found))
        if block < blocks - 1:
            marked.write.parquet(f"{work}/{block}")
            marked = docs.sparkSession.read.parquet(f"{work}/{block}")
    return marked


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with the columns of ``docs``."""
    return mark_leaks(docs, benchmark, **options).where(F.size("leaks") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
