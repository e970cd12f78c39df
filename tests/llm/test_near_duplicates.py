"""Near-duplicate groups against a comparison of all pairs, and the number of pairs in a large group."""

import glob
import hashlib
import random

from pyspark.sql import functions as F

from lakefolio.llm import near_duplicates
from lakefolio.llm.near_duplicates import near_duplicate_groups, similarity, word_runs


def _copies(rng, original, n, edits):
    made = []
    for _ in range(n):
        w = list(original)
        for at in rng.sample(range(len(w)), edits):
            w[at] = f"x{rng.randrange(10**9)}"
        made.append(" ".join(w))
    return made


def _groups_of_all_pairs(texts):
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    runs = [word_runs(t or "") for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            blank = texts[i] is not None and texts[j] is not None and not runs[i] and not runs[j]
            if blank or similarity(runs[i], runs[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in range(len(texts))}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "short text", "Short  text", "another"]
    for _ in range(25):
        original = [f"w{rng.randrange(3000)}" for _ in range(200)]
        texts += [" ".join(original), *_copies(rng, original, rng.randrange(4), 2), *_copies(rng, original, 1, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert got == _groups_of_all_pairs(texts)


def test_links_that_no_hub_has_are_found(spark, monkeypatch):
    """Parts of a long made-up text: two crowds too far apart to be linked, but for a text at the edge of each."""
    long, choose = [f"w{i}" for i in range(300)], near_duplicates.choose_hubs
    texts = [" ".join(long[at:at + 200]) for at in (0, 1, 2, 3, 18, 36, 51, 52, 53, 54)]
    # the first candidates miss the link at the edge, and no hub is chosen
    monkeypatch.setattr(near_duplicates, "neighbours", lambda listed, least: pairs)
    monkeypatch.setattr(near_duplicates, "choose_hubs", lambda rooted: choose(rooted).withColumn("hubs", F.slice("hubs", 1, 0)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    node = {i: bytes.fromhex(hashlib.md5(t.encode()).hexdigest()) for i, t in enumerate(texts)}
    crowds = [(0, 1), (0, 2), (0, 3), (0, 4), (9, 8), (9, 7), (9, 6), (9, 5)]
    pairs = spark.createDataFrame([(*sorted((node[a], node[b]), reverse=True), 0.9) for a, b in crowds], "a binary, b binary, share double")
    assert {r.group_id for r in near_duplicate_groups(docs).collect()} == {0} == set(_groups_of_all_pairs(texts).values())


def test_pairs_grow_with_the_size_of_a_group(spark, tmp_path, monkeypatch):
    """Edited copies of a text that is not in the table itself, most of them not similar enough to each other."""
    rng = random.Random(6)
    original = [f"w{i}" for i in range(200)]
    texts, compared = _copies(rng, original, 240, 5), {}
    for n in (120, 240):
        work = str(tmp_path / str(n))
        monkeypatch.setattr(near_duplicates, "new_run_dir", lambda *_: work)
        near_duplicate_groups(spark.createDataFrame(list(enumerate(texts[:n])), "doc_id long, text string"))
        compared[n] = sum(spark.read.parquet(p).count() for p in glob.glob(f"{work}/pairs-0"))
    assert compared[240] < 3 * compared[120]


def test_crowds_of_texts_that_are_no_near_duplicates_make_few_pairs(spark, tmp_path, monkeypatch):
    """Made-up texts that share bands, but are too far apart to be linked, and an edited copy of each third one."""
    rng = random.Random(8)
    texts = _copies(rng, [f"w{i}" for i in range(200)], 24, 3)
    texts += [_copies(rng, t.split(), 1, 1)[0] for t in texts[::3]]
    monkeypatch.setattr(near_duplicates, "new_run_dir", lambda *_: str(tmp_path / "run"))
    monkeypatch.setattr(near_duplicates, "BLOCK", 12)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()} == _groups_of_all_pairs(texts)
    assert sum(spark.read.parquet(p).count() for p in glob.glob(f"{tmp_path}/run/pairs-*")) <= len(texts)
