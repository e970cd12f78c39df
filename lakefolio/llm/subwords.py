"""SentencePiece encoding and decoding with forward states shared between words.

Pieces never reach across a space, so a text is encoded word by word, each word marked by a
leading ``▁``. The distinct marked words of a batch are sorted, which lays them out as a trie in
depth-first order: the step from one word to the next goes back to their common prefix, and the
forward states up to there are kept. A state holds the last piece of the best segmentation of the
prefix. In unigram models that is the segmentation with the highest sum of scores (Viterbi). In
BPE models, whose scores are merge priorities and do not add up, it is the one segmentation whose
neighbouring pieces merging would have left apart; so ids equal those of the SentencePiece library
for both kinds.

Models must keep text as it is (identity normalisation, dummy prefix, byte fallback); others are
refused. A null text has null ids and decodes to null, an empty one has no ids. A text that holds
``▁`` decodes to a space in its place, as with the library. Memory is bounded by ``AT_ONCE`` and the
longest text. Columns of the input that have the name of a result column are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as proto

from lakefolio.llm.columns import bound_batches

SPACE = "▁"
NONE = -math.inf
RESULTS = ["token_ids", "n_tokens", "round_trip"]


class Subwords:
    """A SentencePiece model as tables."""

    #: Results kept from one batch to the next: whether two pieces stay apart, and the ids of words.
    PAIRS, WORDS = 400_000, 200_000
    #: Bytes of text after which results are handed on.
    AT_ONCE = 2_000_000

    def __init__(self, content: bytes):
        model = proto.ModelProto.FromString(content)
        normal, trained = model.normalizer_spec, model.trainer_spec
        if (normal.precompiled_charsmap or not normal.add_dummy_prefix or normal.remove_extra_whitespaces
                or not trained.byte_fallback or trained.treat_whitespace_as_suffix or trained.model_type not in (1, 2)):
            raise ValueError("only unigram and BPE models with identity normalisation, dummy prefix and byte fallback")
        kinds = proto.ModelProto.SentencePiece
        self.bpe = trained.model_type == 2
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.pieces = [p.piece for p in model.pieces]
        self.scores = [p.score for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        #: Every beginning of a piece, with the id if it is a piece itself, else -1.
        self.begun = {p[:n]: -1 for p in self.ids for n in range(1, len(p))} | self.ids
        self.unknown = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.decoded = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE
                        else p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        self.longest_run = max((len(p) for p in self.ids if not p.strip(SPACE)), default=1)
        self._edges: dict[int, tuple[list, list]] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}

    # --- BPE: which pieces stay neighbours

    def merge(self, text: str) -> tuple[list[str], dict[str, tuple[str, str]]]:
        """The pieces of a short text by merging the best pair again and again, and what each was merged from."""
        parts, made = list(text), {}
        while True:
            best, at = NONE, -1
            for i in range(len(parts) - 1):
                piece = self.ids.get(parts[i] + parts[i + 1])
                if piece is not None and self.scores[piece] > best:
                    best, at = self.scores[piece], i
            if at < 0:
                return parts, made
            made[parts[at] + parts[at + 1]] = parts[at], parts[at + 1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def edges(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stood at the left and at the right end of a piece while it was merged, with the score of its next merge."""
        if piece not in self._edges:
            made, sides = self.merge(self.pieces[piece])[1], []
            for side in (0, 1):
                part, after, steps = self.pieces[piece], NONE, []
                while True:
                    steps.append((part, after))
                    if part not in made:
                        break
                    after = self.scores[self.ids[part]]
                    part = made[part][side]
                sides.append(steps[::-1])
            self._edges[piece] = sides[0], sides[1]
        return self._edges[piece]

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two pieces alone."""
        known = self._apart.get((left, right))
        if known is None:
            ends, starts, i, k = self.edges(left)[1], self.edges(right)[0], 0, 0
            while True:
                (end, next_left), (start, next_right) = ends[i], starts[k]
                joint = self.ids.get(end + start)
                if joint is not None and self.scores[joint] > next_left and self.scores[joint] >= next_right:
                    known = False
                    break
                if next_left == next_right == NONE:
                    known = True
                    break
                if next_left >= next_right:
                    i += 1
                else:
                    k += 1
            if len(self._apart) >= self.PAIRS:
                self._apart.clear()
            self._apart[left, right] = known
        return known

    # --- forward states

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Ids of distinct words, each taken with a leading space mark."""
        begun, apart, bpe, scores = self.begun.get, self._apart.get, self.bpe, self.scores
        found, last = {}, ""
        # forward states of every prefix of the word: where its last piece starts, that piece (below 0: a character
        # without one), the score, and the starts from which a longer piece may still be under way
        starts, pieces, totals, opened = [0], [-1], [0.0], [()]
        for word in sorted(words):
            marked = SPACE + word
            same = min(len(marked), len(last))
            if marked[:same] != last[:same]:
                same = 0
                while marked[same] == last[same]:
                    same += 1
            for states in (starts, pieces, totals, opened):
                del states[same + 1:]
            for end in range(same + 1, len(marked) + 1):
                at, best, total, still = end - 1, -1, NONE, []
                for start in (*opened[-1], end - 1):  # longest piece first
                    piece = begun(marked[start:end])
                    if piece is None:
                        continue
                    still.append(start)
                    if piece < 0:
                        continue
                    if not bpe:
                        if totals[start] + scores[piece] > total:
                            at, best, total = start, piece, totals[start] + scores[piece]
                    elif best < 0:
                        before = pieces[start]
                        if before < 0 or apart((before, piece)) or self.apart(before, piece):
                            at, best, total = start, piece, 0.0
                if best < 0 or (not bpe and marked[end - 1] not in self.ids and totals[-1] + self.unknown > total):
                    at, best, total = end - 1, -1, totals[-1] + self.unknown
                starts.append(at)
                pieces.append(best)
                totals.append(total)
                opened.append(still)
            ids, end = [], len(marked)
            while end:
                if pieces[end] >= 0:
                    ids.append(pieces[end])
                else:
                    ids += [self.bytes[b] for b in reversed(marked[starts[end]:end].encode("utf-8", "replace"))]
                end = starts[end]
            ids.reverse()
            found[word], last = tuple(ids), marked
        return found

    def encode_run(self, length: int) -> list[int]:
        """Ids of a run of space marks."""
        whole, rest = divmod(length, self.longest_run)
        parts = [SPACE * self.longest_run] * whole + self.merge(SPACE * rest)[0]
        return [self.ids[p] for p in parts]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each text. Words of earlier calls are remembered, up to ``WORDS`` of them."""
        def split(text: str) -> list[str]:
            return text.replace(SPACE, " ").split(" ") if text else []

        distinct = {w for t in texts if t for w in split(t)} - {""}
        new = distinct.difference(self._known)
        if len(self._known) + len(new) > self.WORDS:
            self._known = {w: self._known[w] for w in distinct if w in self._known}
        self._known.update(self.encode_words(new))
        ids, found = self._known.__getitem__, []
        for words in (None if t is None else split(t) for t in texts):
            found.append(None if words is None else np.fromiter(
                self._with_runs(words, ids) if "" in words else chain.from_iterable(map(ids, words)), np.int32))
        return found

    def _with_runs(self, words: list[str], ids: Callable[[str], tuple[int, ...]]) -> Iterable[int]:
        """Ids of words of which some are empty: there, spaces follow each other."""
        run, mark = 0, self.ids[SPACE]
        for word in words:
            if not word:
                run += 1
                continue
            own = ids(word)
            if run:
                alone = own[0] == mark  # the word's own mark is free to join the run
                yield from self.encode_run(run + alone)
                own, run = own[alone:], 0
            yield from own
        if run:
            yield from self.encode_run(run)

    def decode(self, ids: np.ndarray | None) -> str | None:
        if ids is None:
            return None
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _loaded(content: bytes) -> Subwords:
    return Subwords(content)


def decoder(model_path: str) -> Callable[[Column], Column]:
    """A column function from ids to text."""
    content = Path(model_path).read_bytes()

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([_loaded(content).decode(i) for i in ids], dtype=object)
    return decode


def _encoded(batches: Iterable[pa.RecordBatch], content: bytes, first: int, names: list[str]) -> Iterable[pa.RecordBatch]:
    """Ids of the texts in the first column beside the columns from ``first`` on, after every ``AT_ONCE`` bytes of text."""
    model = _loaded(content)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // model.AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in pairwise(cuts):
            rows = batch.slice(start, end - start)
            texts = rows.column(0).to_pylist()
            ids = model.encode(texts)
            counts = pa.array([None if i is None else len(i) for i in ids], pa.int32())
            ends = np.cumsum([0, *(0 if i is None else len(i) for i in ids)], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int32), *(i for i in ids if i is not None)])
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=counts.is_null())
            same = pa.array([model.decode(i) == t for i, t in zip(ids, texts)], pa.bool_())
            yield pa.RecordBatch.from_arrays([*rows.columns[first:], lists, counts, same], names)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` (null for a null text) and ``round_trip``: the ids decode to the text.

    ``keep`` names the columns to carry along, by default all. The model file is read here and sent along.
    """
    bound_batches(docs.sparkSession)
    content = Path(model_path).read_bytes()
    carried = [c for c in docs.columns if c.lower() not in RESULTS and (keep is None or c in keep)]
    others = [c for c in carried if c != text]
    first = int(text not in carried)
    sent = docs.select(*[F.col(f"`{c}`") for c in (text, *others)])
    schema = T.StructType([*sent.schema.fields[first:], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.IntegerType()), T.StructField("round_trip", T.BooleanType())])
    names = schema.names
    found = sent.mapInArrow(lambda batches: _encoded(batches, content, first, names), schema)
    return found.select(*[F.col(f"`{c}`") for c in carried], *RESULTS)


def decode_texts(encoded: DataFrame, model_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text that the ids stand for."""
    return encoded.withColumn("decoded", decoder(model_path)(F.col(ids)))
