"""Documents as token pieces, packed into as few training sequences as possible.

A document becomes the ids of its words and an end id. One that is longer than a sequence is cut into
pieces; no other one is. Pieces are dealt at random into partitions of bounded size, and each is packed
by best-fit decreasing: the longest piece first, each into the fullest sequence with room for it.

Dual feasible functions tell how good that is. Such a function changes lengths so that no set which
fits into a sequence outgrows it; the changed lengths of all pieces, divided by the length of a
sequence, are then a number of sequences that no packing can go below. A partition that needs no more
than its best bound is certified and done. Partitions with a gap exchange their pieces and are packed
anew, as long as that saves sequences.

A null text counts as an empty one, which is only an end id. Repeated rows are packed each for itself.
An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lakefolio.llm.columns import bound_batches
from lakefolio.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Words of Latin letters, and marks after them; the tokenizer parts these two.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?*]*)")


class WordIds(dict):
    """The ids of a word as bytes, 4 for each.

    For tokenizers that lose white space and keep letters together: the words of a text can then be
    encoded one by one, and those of Latin letters by the model alone, which is faster by far.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, normal, parted = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # what the model gets for each letter
        self.letters = {i: parted.pre_tokenize_str(normal.normalize_str(chr(i)))[0][0] for i in range(256) if PLAIN.fullmatch(chr(i))}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        elif plain:
            ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.letters))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def cut_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", size: int = 2048,
                  end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """``key, piece, start, length, ids_crc32`` for every piece of at most ``size`` ids, with ``token_ids`` if asked for.

    ``start`` counts the ids of the document before the piece. The checksum is that of the ids as
    little-endian 32-bit numbers. For tokenizers see :class:`WordIds`; the file is read
    here and sent along.
    """
    bound_batches(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    end = np.array([end_id], "<u4").tobytes()
    new = [("piece", T.IntegerType(), pa.int32()), ("start", T.LongType(), pa.int64()), ("length", T.LongType(), pa.int64()),
           ("ids_crc32", T.LongType(), pa.int64()), *([("token_ids", T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))] * with_ids)]
    schema = T.StructType([docs.schema[key], *[T.StructField(name, kind) for name, kind, _ in new]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(content.value)
        for batch in batches:
            rows, made = [], []
            for row, t in enumerate(batch.column(1)):
                ids = b"".join([known[w] for w in WORD.findall(t.as_py() or "")]) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append(row)
                    made.append((piece, at // 4, len(part) // 4, zlib.crc32(part), *([np.frombuffer(part, "<i4")] * with_ids)))
            if made:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *[
                    pa.array(column, kind) for column, (_, _, kind) in zip(zip(*made), new)]], schema.names)

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(cut, schema)


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A number of sequences of ``size`` that no packing of ``lengths`` can go below, by dual feasible functions."""
    count = np.bincount(lengths, minlength=size + 1)
    x = np.arange(size + 1)
    best = -(-int(count @ x) // size)
    for small in range(1, size // 2 + 1):
        # pieces that leave less than ``small`` take a sequence each; those below ``small`` then count for nothing
        best = max(best, -(-int(count[small:size - small + 1] @ x[small:size - small + 1]) // size) + int(count[size - small + 1:].sum()))
    for k in range(1, 101):
        # lengths rounded down to multiples of 1 / k, but for those that are multiples of 1 / (k + 1)
        rounded = np.where((k + 1) * x % size == 0, k * x, (k + 1) * x // size * size)
        best = max(best, -(-int(count @ rounded) // (k * size)))
    return best


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, from 0, and its place there, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by the room they have
    rooms, used = 0, 0  # the bit of each room that some sequence has
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = open_at[room].pop()
            if not open_at[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = size, used, used + 1
        sequence[i], offset[i] = chosen, size - room
        if room > n:
            open_at[room - n].append(chosen)
            rooms |= 1 << (room - n)
    return sequence, offset


def pack(pieces: DataFrame, size: int = 2048, partition_rows: int = 5000, rounds: int = 5) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` from 1 to ``size``.

    The pieces of a sequence follow each other without gaps from 0. Sequence ids are unique, not consecutive.
    """
    spark = pieces.sparkSession
    work = new_run_dir(spark, "packing")
    names = pieces.columns

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # a number for each row, so that repeated rows are dealt apart
    dealt = stored("pieces", pieces.withColumn("__lot", F.monotonically_increasing_id()))
    schema = T.StructType([*dealt.schema.fields, *[T.StructField(n, T.LongType()) for n in (
        "__part", "sequence_id", "offset", "__used", "__bound")]])

    def pack_partition(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset = best_fit(lengths, size)
        used = np.full(len(lengths), sequence.max() + 1)
        added = [(table.column("__part").to_numpy() << 32) + sequence, offset, used, np.full(len(lengths), fewest_sequences(lengths, size))]
        return pa.Table.from_arrays([*table.columns, *[pa.array(a, pa.int64()) for a in added]], schema.names)

    parts, first, done, needed = max(1, math.ceil(dealt.count() / partition_rows)), 0, [], None
    for turn in range(rounds):
        part = F.lit(first) + F.pmod(F.xxhash64("__lot", F.lit(turn)), F.lit(parts))
        packed = stored(f"packed-{turn}", dealt.withColumn("__part", part.cast("long")).groupBy("__part").applyInArrow(pack_partition, schema))
        gap = F.col("used") > F.col("bound")
        total, gaps, in_gaps = packed.groupBy("__part").agg(F.max("__used").alias("used"), F.max("__bound").alias("bound")).agg(
            F.sum("used"), F.count_if(gap), F.sum(F.when(gap, F.col("used")))).first()
        if needed is not None:
            if total >= needed:
                break  # the exchange saved nothing: the packing before it stays
            done.pop()
        done += [packed.where("__used = __bound"), packed.where("__used > __bound")]
        if gaps < 2:
            break
        dealt, first, parts, needed = done[-1].select(*names, "__lot"), first + parts, gaps, in_gaps
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.select(*names, "sequence_id", "offset")


def fill_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, token_ids``: the ids of the pieces of each sequence, in their order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["token_ids"])).alias("token_ids"))
