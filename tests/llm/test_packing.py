"""Token pieces against the tokenizer itself, and packings against bounds and small exact solutions."""

import os
import random
import zlib
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakefolio.llm.packing import best_fit, cut_documents, fewest_sequences, fill_sequences, pack

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
# texts made up for the test, damaged ones included
TEXTS = [None, "", " \n\t", "It's 'S ÉTÉ E\u0301 \u0301x ΑΣ ΑΣ. \u3000全角 \x1c a\x1cb", "<|endoftext|> a<|endoftext|>", "word, Word... 12.5!?",
         "light and stone; " * 700, "x" * 5000, *["the river %d" % (i % 7) * (i % 40) for i in range(300)]]


def test_pieces_and_sequences_hold_the_ids_of_every_text(spark):
    docs = spark.createDataFrame([(i // 2 if i > 20 else None, t, "old") for i, t in enumerate(TEXTS)], "key int, text string, piece string")
    pieces = cut_documents(docs, TOKENIZER, key="key", size=256, with_ids=True)
    packed = pack(pieces, size=256, partition_rows=60)
    packed.write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/packed-test")
    rows = spark.read.parquet(path).collect()

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    want = []
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for n, at in enumerate(range(0, len(ids), 256)):
            part = ids[at:at + 256]
            want.append((i // 2 if i > 20 else -1, n, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), part))
    assert sorted((-1 if r.key is None else r.key, r.piece, r.start, r.length, r.ids_crc32, r.token_ids) for r in rows) == sorted(want)

    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length, r.token_ids))
    filled = {r.sequence_id: r.token_ids for r in fill_sequences(spark.read.parquet(path)).collect()}
    for sequence, own in places.items():
        own.sort()
        assert [at for at, _, _ in own] == np.cumsum([0, *(n for _, n, _ in own[:-1])]).tolist()
        assert filled[sequence] == [i for _, _, ids in own for i in ids] and len(filled[sequence]) <= 256
    assert len(places) <= 1.02 * sum(w[3] for w in want) / 256 + 4


def test_no_rows(spark):
    assert pack(cut_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER)).collect() == []


def test_exchange_never_costs_sequences_and_loses_no_rows(spark):
    # partitions so small that few are packed without a gap; the same id in all rows, as for repeated rows
    rows = spark.range(300).select(F.lit(7).alias("id"), F.when(F.col("id") % 3 == 0, 51).when(F.col("id") % 3 == 1, 34)
                                   .otherwise(15).cast("long").alias("length"))
    once, exchanged = ([r.sequence_id for r in pack(rows, size=100, partition_rows=10, rounds=n).collect()] for n in (1, 5))
    assert len(once) == len(exchanged) == 300
    assert 100 <= len(set(exchanged)) <= len(set(once)) <= 130


def fewest(lengths, size):
    best = len(lengths)
    for choice in product(range(len(lengths)), repeat=len(lengths)):
        if len(set(choice)) < best and all(sum(n for n, c in zip(lengths, choice) if c == b) <= size for b in set(choice)):
            best = len(set(choice))
    return best


def test_bounds_never_exceed_the_best_packing():
    draw = random.Random(3)
    for _ in range(150):
        size = draw.randrange(4, 30)
        lengths = np.array([draw.randrange(1, size + 1) for _ in range(draw.randrange(1, 6))])
        exact, sequence = fewest(lengths.tolist(), size), best_fit(lengths, size)[0]
        assert fewest_sequences(lengths, size) <= exact <= sequence.max() + 1
        assert np.bincount(sequence, lengths).max() <= size
    assert fewest_sequences(np.full(9, 51), 100) == 9 and fewest_sequences(np.full(9, 34), 100) == 5
