"""Groups of near-duplicate texts by ProbMinHash signatures.

Texts are compared by their runs of five words, weighted by how often they occur. For a
signature, each run sends arrivals to the registers as a Poisson process whose rate is its
weight; a register keeps the first one. Runs whose next arrival comes after all registers are
taken stop early. Two texts agree in a register with the probability Jaccard similarity of their
weighted runs. As a text may also be a copy but for how often a passage repeats, one with repeated
runs gets a second signature, in which every run counts once. Both are searched for candidates.

Banding looks for agreement in ``ROWS`` registers in a row. Each signature is listed once for
every band, rotated so that the band comes first, and the list is sorted: texts that agree in a
band, and in most of what follows, stand side by side. Comparing each entry with the next few
gives first candidates in proportion to the number of texts, however many share a band, and a sort
by range splits any group over many tasks.

Candidates are verified on the texts themselves: they are linked if the share of common runs, or
the weighted similarity, reaches the threshold. Groups are the connected components of the links.
Each text is first compared with its most similar earlier neighbour. Then every band with texts of
several groups gets up to three hubs: the text with most links so far, such as the original of many
copies, and the most linked ones of two different groups. Each text is compared with one hub that it
meets, that with most links. What is left are bands whose texts still belong to several groups. There
every text outside the band's largest group is compared with all texts of other groups, where they
are: a task gets a block of texts and returns only links that join two groups, fewer than it has
groups. The time of this part grows with the number of such texts times the size of their band.
``exhaustive`` does so from the start, without hubs. Texts that differ only in case and white space
are one from the start.

Texts of one to four words are a single run. Texts without a word are copies of each other. A null
text is a group of its own. An empty table gives an empty result. Rows with equal keys get the
groups of their own texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefolio.llm.columns import bound_batches, let, words
from lakefolio.llm.components import components
from lakefolio.llm.skew import spread_join
from lakefolio.session import new_run_dir

RUN = 5
REGISTERS, ROWS = 80, 4
#: Entries that each one is compared with in the sorted list.
NEIGHBOURS = 3
#: Texts of a band that are compared with each other at once, and their characters, about.
BLOCK, BLOCK_CHARACTERS = 1000, 8_000_000
#: Weighted runs handled at once; bounds the memory of a task.
AT_ONCE = 400_000


def run_hashes(text: Column) -> Column:
    """A hash for every run of ``RUN`` words, in any case; of the whole text if it is shorter."""
    def hashes(w: Column) -> Column:
        return F.when(F.size(w) == 0, F.array().cast("array<long>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - RUN, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN)])))
    return let(words(F.lower(text)), hashes)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(runs: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """One byte for each register of each text; ``runs`` holds the run hashes of the texts, repeats included."""
    owner = np.repeat(np.arange(len(runs), dtype=np.uint64), [len(r) for r in runs])
    flat = np.concatenate([np.empty(0, np.uint64), *[r.view(np.uint64) for r in runs]])
    _, first, weight = np.unique(_mix(flat) ^ _mix(owner + np.uint64(1)), return_index=True, return_counts=True)
    run, owner, weight = flat[first], owner[first].astype(np.int64), weight.astype(float)
    earliest = np.full(len(runs) * registers, np.inf)
    kept = np.zeros(len(runs) * registers, np.uint8)
    time, turn = np.zeros(len(run)), 0
    while len(run):
        turn += 1
        draw = _mix(run + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) / 2.0**53) / weight
        register = owner * registers + (_mix(draw) % np.uint64(registers)).astype(np.int64)
        sooner = np.flatnonzero(time < earliest[register])
        sooner = sooner[np.argsort(-time[sooner], kind="stable")]  # the earliest is written last and stays
        earliest[register[sooner]] = time[sooner]
        kept[register[sooner]] = (_mix(run[sooner] ^ np.uint64(0x5DEECE66D)) & np.uint64(255)).astype(np.uint8)
        going = time < earliest.reshape(-1, registers).max(axis=1)[owner]
        run, owner, weight, time = run[going], owner[going], weight[going], time[going]
    return kept.reshape(-1, registers)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the column ``runs`` by ``signatures``, for as many rows at once as hold ``AT_ONCE`` runs.

    The first one weighs runs by how often they occur. If any occurs twice, a second one counts each once.
    """
    for batch in batches:
        part = np.cumsum(batch["runs"].map(len).to_numpy()) // AT_ONCE
        for _, own in batch.groupby(part):
            runs = own["runs"].to_list()
            made = [[s.tobytes()] for s in signatures(runs)]
            once = [np.unique(r) for r in runs]
            repeating = [i for i, r in enumerate(runs) if len(once[i]) < len(r)]
            for i, s in zip(repeating, signatures([once[i] for i in repeating])):
                made[i].append(s.tobytes())
            yield own.drop(columns="runs").assign(signatures=made)


def _neighbours(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Pairs of close entries of a sorted list that agree in their band, with their share of equal registers."""
    tail = None
    for batch in batches:
        if tail is not None:
            batch = pd.concat([tail, batch], ignore_index=True)
        old = 0 if tail is None else len(tail)
        lines = np.frombuffer(b"".join(batch["line"]), np.uint8).reshape(len(batch), -1)
        nodes, found = batch["node"].to_numpy(), []
        for step in range(1, NEIGHBOURS + 1):
            later = np.arange(max(step, old), len(batch))
            later = later[(lines[later, :ROWS + 1] == lines[later - step, :ROWS + 1]).all(axis=1)
                              & (nodes[later] != nodes[later - step])]
            share = (lines[later, 1:] == lines[later - step, 1:]).mean(axis=1)
            later, share = later[share >= least], share[share >= least]
            found.append(pd.DataFrame({"a": nodes[later], "b": nodes[later - step], "share": share}))
        yield pd.concat(found)
        tail = batch.tail(NEIGHBOURS)


def neighbours(listed: DataFrame, least: float) -> DataFrame:
    """Distinct pairs ``a > b`` of nodes that share a band of ``listed`` (``band, node, signature``) and stand close in its list."""
    before = F.conv(F.hex(F.substring("band", 1, 1)), 16, 10).cast("int") * ROWS
    line = F.concat("band", F.substring(F.col("signature"), before + ROWS + 1, F.lit(REGISTERS)), F.substring(F.col("signature"), F.lit(1), before))
    pairs = (listed.select("node", line.alias("line")).repartitionByRange("line", "node").sortWithinPartitions("line", "node")
             .mapInPandas(lambda batches: _neighbours(batches, least), "a binary, b binary, share double"))
    return (pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "share")
            .groupBy("a", "b").agg(F.max("share").alias("share")))


def bridges(texts: list[str], group: np.ndarray, asks: np.ndarray, asked: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Links between different groups of ``texts``, from those that ask to those that are asked.

    A link that only joins what earlier ones have joined is left out.
    """
    runs, group = [word_runs(t) for t in texts], group.copy()
    distinct = np.array([len(r) for r in runs])
    owner = np.repeat(np.arange(len(runs)), distinct)
    run = np.unique(np.fromiter((hash(r) for own in runs for r in own), np.int64, len(owner)), return_inverse=True)[1]
    times = np.fromiter((n for own in runs for n in own.values()), float, len(owner))
    weight = np.bincount(owner, times, len(runs))
    repeats, part = weight > distinct, times / weight[owner]
    for x in np.flatnonzero(asks):
        of_x = np.zeros(run.max(initial=0) + 1)
        of_x[run[owner == x]] = part[owner == x]
        shared = of_x[run]
        common = np.bincount(owner, shared > 0, len(runs))
        near = common >= threshold * (distinct + distinct[x] - common) - 1e-6
        if repeats.any():  # the weighted similarity is at most the common part of the weights
            near |= (repeats | repeats[x]) & (np.bincount(owner, np.minimum(shared, part), len(runs)) >= threshold - 1e-6)
        for y in np.flatnonzero(near & asked & (group != group[x])):
            if group[y] != group[x] and similarity(runs[x], runs[y]) >= threshold:
                group[group == group[y]] = group[x]
                yield x, y


def _across(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """The ``bridges`` of each block of texts of a band."""
    for batch in batches:
        for members in batch["members"]:
            node, root, text, asks, asked = ([m[c] for m in members] for c in ("node", "root", "text", "asks", "asked"))
            group = np.unique(np.array(root, object), return_inverse=True)[1]
            found = list(bridges(text, group, np.array(asks), np.array(asked), threshold))
            yield pd.DataFrame({"a": [node[x] for x, _ in found], "b": [node[y] for _, y in found]})


def _bands() -> Column:
    """The bands of the column ``signature``, each with its number in front."""
    return F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // ROWS - 1)), lambda k: F.concat(
        F.unhex(F.lpad(F.hex(k), 2, "0")), F.substring(F.col("signature"), k * ROWS + 1, F.lit(ROWS))))


def shared_bands(texts: DataFrame) -> DataFrame:
    """``band, node, length`` for every band that a node of ``texts`` (``node, length, signature``) shares with another one."""
    listed = texts.select(F.explode(_bands()).alias("band"), "node", "length")
    shared = listed.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("band")
    return listed.join(shared.hint("merge"), "band", "left_semi").distinct()


def choose_hubs(rooted: DataFrame) -> DataFrame:
    """``band, hubs`` for each band of ``rooted`` (``band, node, root, degree``) with several roots.

    The hubs are the text with most links, and the most linked ones of the band's first and last group.
    """
    text = F.struct("degree", "node", "root")
    best = rooted.groupBy("band").agg(
        F.max_by(text, F.struct("degree", "node")).alias("most"), F.min_by(text, F.struct("root", -F.col("degree"), "node")).alias("low"),
        F.max_by(text, F.struct("root", "degree", "node")).alias("high"))
    return best.where("low.root != high.root").select("band", F.array_distinct(F.array("most", "low", "high")).alias("hubs"))


def across_groups(rooted: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that join the groups of every band of ``rooted`` (``band, node, length, root``) whose texts are similar enough.

    Bands with the same texts are searched once. Texts of a band's largest group are dealt to blocks and only
    asked; all others also ask, in parts of their own, and each part meets each block.
    """
    groups = rooted.groupBy("band", "root").agg(
        F.count("*").alias("n"), F.sum("length").alias("length"), F.bit_xor(F.xxhash64("node")).alias("mark"), F.min("node").alias("low"), F.max("node").alias("high"))

    def blocks(n: Column, length: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK, length / BLOCK_CHARACTERS, F.lit(1))).cast("int")

    largest = F.max(F.struct("n", "length", "root"))
    mixed = (groups.groupBy("band").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("length").alias("length"), largest.alias("main"),
        F.bit_xor("mark").alias("mark"), F.min("low").alias("low"), F.max("high").alias("high")).where("groups > 1")
        .groupBy("n", "mark", "low", "high").agg(F.min(F.struct("band", "length", "main")).alias("one"))
        .select("one.band", F.col("one.main.root").alias("main"), blocks(F.col("n"), F.col("one.length")).alias("blocks"),
                blocks(F.col("n") - F.col("one.main.n"), F.col("one.length") - F.col("one.main.length")).alias("parts")))
    asks, block, part = F.col("root") != F.col("main"), F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node"), "parts")
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(block.alias("block"), p.cast("long").alias("part")))
    asking = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.cast("long").alias("block"), part.alias("part")))
    dealt = (rooted.join(mixed.hint("merge"), "band")
             .withColumn("at", F.explode(F.when(asks, F.array_union(met, asking)).otherwise(met)))
             .select("band", "at", "node", "root", (asks & (F.col("at.part") == part)).alias("asks"), (F.col("at.block") == block).alias("asked")))
    return (dealt.join(texts.hint("merge"), "node").groupBy("band", "at")
            .agg(F.collect_list(F.struct("node", "root", "text", "asks", "asked")).alias("members")).select("members")
            .mapInPandas(lambda batches: _across(batches, threshold), "a binary, b binary"))


def word_runs(text: str) -> Counter:
    w = text.lower().split()
    return Counter(zip(*[w[i:] for i in range(RUN)])) if len(w) >= RUN else Counter([tuple(w)] if w else [])


def similarity(a: Counter, b: Counter) -> float:
    """The larger of the Jaccard similarity of the runs and the probability Jaccard of their weights."""
    common = [r for r in a if r in b]
    if not common:
        return 0.0
    plain = len(common) / (len(a) + len(b) - len(common))
    # 1 / sum over j of max(a_j / a_i, b_j / b_i) for each common run i, by sums over runs in order of a_j / b_j
    x = np.array([a[r] for r in common], float)
    y = np.array([b[r] for r in common], float)
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    only_a, only_b = sum(a.values()) - x.sum(), sum(b.values()) - y.sum()
    from_here = np.cumsum(x[::-1])[::-1] + only_a
    before = np.cumsum(y) - y + only_b
    return max(plain, float((1 / (from_here / x + before / y)).sum()))


@F.pandas_udf(T.DoubleType())
def text_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    runs = lru_cache(maxsize=64)(word_runs)  # a hub comes with many others
    return pd.Series([similarity(runs(x), runs(y)) for x, y in zip(a, b)], dtype=float)


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The stored ``pairs`` whose texts (``node, text``) are similar enough. Many pairs may have the same ``a``."""
    left, right = (texts.select(F.col("node").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    near = spread_join(pairs.select("a", "b"), left, "a", by="b").join(right.hint("merge"), "b")
    return near.where(text_similarity("text_a", "text_b") >= threshold).select("a", "b")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                          exhaustive: bool = False) -> DataFrame:
    """``key, group_id`` for every row: the smallest key among the texts it is a near duplicate of."""
    spark = docs.sparkSession
    bound_batches(spark)
    work = new_run_dir(spark, "near-duplicates")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    node = F.unhex(F.md5(F.array_join(words(F.lower(text)), " ")))
    runs = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), node.alias("node"), F.length(text).alias("length"), run_hashes(F.col(text)).alias("runs"))
    signed = stored("signed", runs.mapInPandas(
        _signed, T.StructType([*runs.schema[:-1], T.StructField("signatures", T.ArrayType(T.BinaryType()))])))
    # a pair at the threshold has a share of equal registers below this with a probability of 1 in 100,000
    least = threshold - 4.3 * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    signs = stored("signatures", signed.groupBy("node").agg(F.first("signatures").alias("signatures"), F.max("length").alias("length")))
    single = signs.select("node", "length", F.explode("signatures").alias("signature"))
    banded = stored("bands", shared_bands(single))
    texts = stored("texts", docs.where(F.col(text).isNotNull()).select(node.alias("node"), F.col(text).alias("text"))
                   .join(banded.select("node").distinct().hint("merge"), "node", "left_semi").dropDuplicates(["node"]))

    listed = banded.join(single.drop("length").hint("merge"), "node").where(F.array_contains(_bands(), F.col("band")))
    near = neighbours(listed, least)
    closest = stored("closest", near.groupBy("a").agg(F.max_by("b", F.struct("share", "b")).alias("b")))
    links = stored("closest-links", verified(closest, texts, threshold))
    groups = components(links, f"{work}/closest-groups")
    if not exhaustive:
        degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
        rooted = stored("rooted-0", banded.join(groups.join(degrees, "node").hint("merge"), "node", "left").select(
            "band", "node", F.coalesce("root", "node").alias("root"), F.coalesce("degree", F.lit(0)).alias("degree")))
        hubs = stored("hubs-0", choose_hubs(rooted))
        met = spread_join(rooted, hubs, "band", by="node").select(
            "node", F.array_max(F.filter("hubs", lambda h: h["root"] != F.col("root"))).alias("hub"))
        pairs = stored("pairs-0", met.groupBy("node").agg(F.max("hub").alias("hub")).where("hub IS NOT NULL")
                       .select(F.col("hub.node").alias("a"), F.col("node").alias("b")))
        links = links.union(stored("links-0", verified(pairs, texts, threshold)))
        groups = components(links, f"{work}/groups-0")
    rooted = stored("rooted-1", banded.join(groups.hint("merge"), "node", "left").withColumn("root", F.coalesce("root", "node")))
    found = stored("links-1", across_groups(rooted, texts, threshold))
    groups = components(links.union(found), f"{work}/groups-1")
    placed = signed.select("key", "node").join(groups, "node", "left").select("key", F.coalesce("root", "node").alias("root"))
    named = placed.join(placed.groupBy("root").agg(F.min("key").alias("group_id")), "root").select("key", "group_id")
    alone = docs.where(F.col(text).isNull()).select(F.col(key).alias("key"), F.col(key).alias("group_id"))
    return named.union(alone).withColumnRenamed("key", key)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest key. Rows with equal keys stay or go together."""
    work = new_run_dir(docs.sparkSession, "dropped")
    near_duplicate_groups(docs, key, text, threshold).where(F.col(key) != F.col("group_id")).select(key).write.parquet(work)
    return docs.join(docs.sparkSession.read.parquet(work), key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
