"""Similarity search against brute force, recall of the approximate index, embeddings."""

import numpy as np
import pytest

from lakefolio.functions.embedding import hashed_bow


def _brute(rows, k=10):
    q = [(i, np.asarray(v, dtype=np.float64)) for i, v in rows if i < 10]
    c = [(i, np.asarray(v, dtype=np.float64)) for i, v in rows if i >= 10]
    out = {}
    for qi, qv in q:
        scores = [(-(qv @ cv) / (np.linalg.norm(qv) * np.linalg.norm(cv)), ci) for ci, cv in c
                  if len(cv) == len(qv)]
        out[qi] = [(ci, -s) for s, ci in sorted(scores)[:k]]
    return out


def _usable(v):
    return v is not None and all(x is not None for x in v) and np.linalg.norm(np.asarray(v, float)) > 0


def test_hashed_embedding_is_deterministic_and_unit():
    v = hashed_bow(["ETF 보수가 낮은 상품", "ETF 보수가 낮은 상품", ""])
    assert v.shape == (3, 1024)
    assert np.array_equal(v[0], v[1])
    assert abs(np.linalg.norm(v[0]) - 1) < 1e-12 and not v[2].any()
