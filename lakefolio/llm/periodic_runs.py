"""Stretches of words that repeat themselves with a period, found and collapsed.

A run of period ``q`` is a stretch in which words ``q`` apart are equal, ``q`` is its smallest
period, and no neighbouring word continues it: a phrase, a line or a whole section said again and
again. Such text teaches a language model to loop.

Suffixes of a text that begin with the same words fall into classes, which are united in the order
of their longest common prefix (LCP), longest first, as Kruskal's algorithm unites trees. Each class
keeps its positions in order. When two classes meet at a prefix of ``n`` words, positions that
become neighbours at a distance ``q <= n`` seed a run: ``n + q`` words from the first of them have
the period ``q``, and no smaller one, or a position between them would have joined earlier. Only
positions that a run could need take part, so the work beyond sorting grows with the repeated words.

A null text counts as one without words. Rows with equal keys are handled each for itself. An empty
table gives an empty result. A whole text is held in memory with about 100 bytes a word.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lakefolio.llm.columns import bound_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(T.StructType(
    [T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))), T.StructField("collapsed_text", T.StringType())])
#: Words handled at once, unless a single text has more; bounds the memory of a task.
AT_ONCE = 300_000

Run = tuple[int, int, int]


def _sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that stand side by side in sorted order and share their first words, as positions ``a`` and ``b``.

    All that share ``least`` words are among them. By prefix doubling: only suffixes that are still equal
    to others are sorted again, by twice as many words.
    """
    order = np.argsort(words, kind="stable")
    place, key, width = np.arange(len(words)), words[order], 1
    rank, sorted_at, later = np.empty(len(words), np.int64), np.empty(len(words), np.int64), None
    while len(order):
        first = np.append(True, key[1:] != key[:-1])
        rank[order] = place[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
        if later is None and width * 2 > least:
            later = place[~first]  # the groups keep their places, whatever their order will be
        sorted_at[place] = order
        tied = ~first | np.append(~first[1:], False)
        order, place = order[tied], place[tied]
        key = rank[order] * len(words) + rank[order + width]
        again = np.argsort(key, kind="stable")
        order, key, width = order[again], key[again], width * 2
    later = np.empty(0, np.int64) if later is None else later
    return sorted_at[later - 1], sorted_at[later]


def _common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share, for neighbours in sorted order; ``b`` ascends.

    From one position to the next the number falls by one at most, so each word is compared about once.
    """
    shared, view, last, n = [], memoryview(words), -1, 0
    for x, y in zip(a.tolist(), b.tolist()):
        n = n - 1 if y == last + 1 and n else 0
        while view[x + n] == view[y + n]:
            n += 1
        shared.append(n)
        last = y
    return np.array(shared, np.int64)


def find_runs(words: np.ndarray, exponent: int = 4, min_length: int = 6) -> list[Run]:
    """Runs ``(start, length, period)`` of at least ``min_length`` words and ``exponent`` periods, in order.

    ``words`` are numbers. The first and the last one, and any that parts two texts, occur nowhere else.
    """
    needed = min(max((exponent - 1) * q, min_length - q) for q in range(1, min_length + 1))
    a, b = _sorted_suffixes(words, needed)
    ascending = np.argsort(b, kind="stable")
    a, b = a[ascending], b[ascending]
    shared = _common_prefixes(words, a, b)
    longest_first = np.argsort(-shared, kind="stable")[:int((shared >= needed).sum())]
    runs: list[Run] = []

    def seed(i: int, j: int, n: int) -> None:
        q = j - i
        if n >= (exponent - 1) * q and n + q >= min_length and words[i - 1] != words[j - 1]:
            runs.append((i, n + q, q))

    classes: dict[int, list[int]] = {}
    for x, y, n in zip(*(column[longest_first].tolist() for column in (a, b, shared))):
        small, large = sorted((classes.get(x) or [x], classes.get(y) or [y]), key=len)
        for k, i in enumerate(small):
            at = bisect_left(large, i)
            if at and (k == 0 or small[k - 1] < large[at - 1]):
                seed(large[at - 1], i, n)
            if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
                seed(i, large[at], n)
        for i in small if len(large) > 1 else small + large:
            classes[i] = large
        if len(small) * 16 < len(large):
            for i in small:
                insort(large, i)
        else:
            large += small
            large.sort()
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapse(texts: list[list[str]], exponent: int, min_length: int) -> list[tuple[int, list[dict], str]]:
    """Words, runs and collapsed text of each text, given as its words."""
    # a number that occurs nowhere else stands before, between and after the texts
    starts = np.cumsum([1, *[len(t) + 1 for t in texts]])
    words, inside = np.empty(starts[-1], np.int64), np.ones(starts[-1], bool)
    inside[starts - 1] = False
    words[inside] = pd.factorize(np.array([w for t in texts for w in t], object))[0]
    words[~inside] = -np.arange(1, len(starts) + 1)
    runs: list[list[dict]] = [[] for _ in texts]
    change = np.zeros(len(words), np.int64)
    for start, length, period in find_runs(words, exponent, min_length):
        owner = int(np.searchsorted(starts, start, "right")) - 1
        runs[owner].append({"start": start - int(starts[owner]), "length": length, "period": period})
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change) == 0
    return [(len(t), found, " ".join(compress(t, kept[at:at + len(t)].tolist()) if found else t))
            for t, found, at in zip(texts, runs, starts.tolist())]


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None, exponent: int = 4,
                  min_length: int = 6) -> DataFrame:
    """Add ``n_words``, ``runs`` (``start, length, period`` in words, from 0) and ``collapsed_text``.

    A run has at least ``exponent`` periods and ``min_length`` words. The collapsed text keeps the first
    period of each run, unless another run repeats it, and joins all words by one space. ``keep`` names
    the columns to carry along, by default all; those with the names of new ones are replaced.
    """
    bound_batches(docs.sparkSession)
    new = RESULT.fieldNames()
    carried = [c for c in docs.columns if c.lower() not in new and (keep is None or c in keep)]
    sent = docs.select(F.col(f"`{text}`").alias("__text"), *[F.col(f"`{c}`") for c in carried if c != text])
    first = int(text not in carried)
    schema = T.StructType([*sent.schema.fields[first:], *RESULT.fields])
    names = schema.names

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, waiting, size = [], [], 0
            for t in batch.column(0):
                waiting.append(WORD.findall(t.as_py() or ""))
                size += len(waiting[-1])
                if size >= AT_ONCE:
                    made += _collapse(waiting, exponent, min_length)
                    waiting, size = [], 0
            made += _collapse(waiting, exponent, min_length)
            if made:
                added = [pa.array(column, kind) for column, kind in zip(zip(*made), to_arrow_schema(RESULT).types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[first:], *added], names)

    found = sent.mapInArrow(collapse, schema)
    return found.select(*[F.col("__text" if c == text else f"`{c}`").alias(c) for c in carried], *new)
