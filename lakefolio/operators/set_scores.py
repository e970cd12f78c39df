"""The best items for many sets of keys, where each key adds a weight to some items.

Words add to the scores of texts that have them, funds to those of funds held together with them. Joining
sets with weights would make a row for each set, key and item, far more than there are of either. Here sets
and items are dealt into blocks, each pair of blocks meets in one task that adds up the weights with NumPy,
and only the best few items of a block leave it. Both sizes of a block are fixed, so a task's memory is too.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sets in a block, and weights in a block of items, about.
SET_ROWS, WEIGHT_ROWS = 20_000, 400_000


def _best_of_block(k: int, skip_own: bool):
    def best(_, sets: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        ids, items, scores = [], [], []
        if len(sets) and len(weights):
            key, keys = pd.factorize(weights["key"])
            item, names = pd.factorize(weights["item"], sort=True)
            order = np.lexsort((item, key))
            item, weight, names = item[order], weights["weight"].to_numpy(float)[order], names.to_numpy(object)
            end = np.bincount(key).cumsum()
            span = dict(zip(keys, map(slice, [0, *end[:-1]], end)))
            place = {name: i for i, name in enumerate(names)} if skip_own else {}
            for set_id, own in zip(sets["set_id"], sets["keys"]):
                spans = [span[x] for x in own if x in span]
                if not spans:
                    continue
                total = np.bincount(np.concatenate([item[s] for s in spans]), np.concatenate([weight[s] for s in spans]), len(names))
                total[[place[x] for x in own if x in place]] = 0
                if k < len(total):
                    # rounding keeps the order, so ties with the k-th best lie within a rounding step below it
                    near = np.flatnonzero(total >= np.partition(total, -k)[-k] - 2e-9)
                else:
                    near = np.arange(len(total))
                score = np.round(total[near], 9)
                top = np.lexsort((near, -score))[:k]
                top = top[score[top] > 0]
                ids += [set_id] * len(top)
                items += names[near[top]].tolist()
                scores += score[top].tolist()
        return pd.DataFrame({"set_id": pd.Series(ids, dtype=object), "item": pd.Series(items, dtype=object), "score": pd.Series(scores, dtype=float)})
    return best


def best_items(sets: DataFrame, weights: DataFrame, k: int, skip_own: bool = False) -> DataFrame:
    """``set_id, rank, item, score``: the ``k`` items with the highest sum of weights over the keys of each set.

    ``sets`` has ``set_id, keys``, all strings, and no key twice in a set; ``weights`` has ``key, item, weight``,
    once for each key and item. Both are read twice and should be stored. Scores are rounded to nine decimals,
    those above 0 count, and ties go to the smaller item. ``skip_own`` leaves out items that are keys of the set.
    """
    set_blocks, item_blocks = (max(1, math.ceil(rows.count() / most)) for rows, most in ((sets, SET_ROWS), (weights, WEIGHT_ROWS)))

    def dealt(rows: DataFrame, by: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(by), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    found = (dealt(sets, "set_id", "sb", set_blocks, "ib", item_blocks).groupBy("sb", "ib")
             .cogroup(dealt(weights, "item", "ib", item_blocks, "sb", set_blocks).groupBy("sb", "ib"))
             .applyInPandas(_best_of_block(k, skip_own), "set_id string, item string, score double"))
    best = Window.partitionBy("set_id").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("set_id", "rank", "item", "score")
