"""A deterministic stand-in sentence embedding: signed feature hashing of words.

No model weights ship with the library and no model endpoint is assumed, so
the default embedder hashes lower-cased word tokens (plus Hangul character
bigrams, since Korean words inflect) into ``dim`` signed buckets and
L2-normalizes. It measures word overlap, not meaning; pass any callable with
the same signature to use a real model.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import xxhash

DIM = 1024
_WORD = re.compile(r"\w+", re.UNICODE)
_HANGUL = re.compile(r"[가-힣]{2,}")


def _tokens(text: str) -> list[str]:
    text = (text or "").lower()
    toks = _WORD.findall(text)
    for run in _HANGUL.findall(text):
        toks.extend(run[i:i + 2] for i in range(len(run) - 1))
    return toks


def hashed_bow(texts: Sequence[str], dim: int = DIM) -> np.ndarray:
    """One unit-length float64 vector per text (all zeros for a text without words)."""
    out = np.zeros((len(texts), dim), dtype=np.float64)
    for i, text in enumerate(texts):
        for tok in _tokens(text):
            h = xxhash.xxh64_intdigest(tok.encode("utf-8"))
            out[i, h % dim] += 1.0 if (h >> 63) & 1 else -1.0
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    np.divide(out, norms, out=out, where=norms > 0)
    return out
