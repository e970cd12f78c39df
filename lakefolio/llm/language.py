"""Language identification by compression.

Each language has a zstandard dictionary of raw text in that language. A text is encoded with
every dictionary, and the language whose dictionary makes it smallest is the prediction: text
shares more strings with its own language than with others. Before encoding, a text is reduced
to its distinct lower-case words, so that capitals, digits, marks and repetition do not hide
the language. Whole texts are encoded, in blocks, so that every part of a long text counts.

The score is the share of the winner when every byte saved doubles a language's weight: 1 over
the number of languages for a tie, near 1 for a clear case. A text is accepted unless it has no
letter or shows next to no difference. In a short text a byte is a coarse measure: there, among
languages next to equal, the one that knows most of its words wins, and only if that is a tie too
is the text rejected. A null text, and one without letters, is ``und`` with score 0. Remaining
ties go to the language with more training rows.
With no training rows at all every text is ``und``. Columns of the input that have the name of
a result column are replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefolio.llm.columns import bound_batches

LEVEL = 6
BLOCK_BYTES = 16_384
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
RESULT = "lang_pred string, score double, accepted boolean"


def distinct_words(text: str) -> bytes:
    """The words that hold a letter; signs such as ½ and ² are numbers."""
    return " ".join(dict.fromkeys(w for w in WORD.findall(text.lower()) if not w.isnumeric())).encode("utf-8", "replace")


@dataclass(frozen=True)
class LanguageModel:
    """Raw-content dictionaries, most frequent language first."""

    dictionaries: tuple[tuple[str, bytes], ...]
    #: A text is rejected if the second-best encoding is less than this share longer than the best, or as long ...
    min_margin: float = 0.01
    #: ... unless its best encoding is shorter than this many bytes and its known words decide.
    decisive_bytes: int = 200

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        content = distinct_words(text or "")
        if not content or not self.dictionaries:
            return UNKNOWN, 0.0, False
        blocks = [content[i:i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
        sizes = [(sum(len(c.compress(b)) for b in blocks), i) for i, c in enumerate(_compressors(self.dictionaries))]
        best = min(sizes)
        score = 1 / sum(2.0 ** max(best[0] - size, -1000) for size, _ in sizes)
        close = [i for size, i in sizes if size == best[0] or size - best[0] < self.min_margin * best[0]]
        if len(close) == 1:
            return self.dictionaries[best[1]][0], score, True
        if best[0] >= self.decisive_bytes:
            return self.dictionaries[best[1]][0], score, False
        words, known = content.split(b" "), _known_words(self.dictionaries)
        counts = {i: sum(w in known[i] for w in words) for i in close}
        most = [i for i in close if counts[i] == max(counts.values())]
        return self.dictionaries[most[0] if len(most) == 1 else best[1]][0], score, len(most) == 1


@lru_cache(maxsize=4)
def _known_words(dictionaries: tuple[tuple[str, bytes], ...]) -> list[frozenset[bytes]]:
    return [frozenset(content.split(b" ")) for _, content in dictionaries]


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in dictionaries:
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False))
    return made


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    dictionary_bytes: int = 100_000, bytes_per_text: int = 400) -> LanguageModel:
    """Build a dictionary for each language code from a bounded sample of its texts.

    The sample is drawn by a hash of ``key``, so that it is the same in every run. It holds about
    twice the ``dictionary_bytes / bytes_per_text`` texts that a dictionary takes, and of each the
    first words up to ten times ``bytes_per_text`` characters: the rows that reach the driver are
    bounded for each language whatever the size of the table.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    rows = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not rows:
        return LanguageModel(())
    wanted = 2 * dictionary_bytes / bytes_per_text
    share = F.create_map(*[F.lit(x) for code, n in rows.items() for x in (code, min(1.0, wanted / n))])
    order = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_003)) / 1_000_003
    sample = (known.where(order < F.element_at(share, F.col(lang)))
              .select(lang, order.alias("at"), F.left(text, F.lit(10 * bytes_per_text)).alias("text"))
              .toPandas().sort_values(["at", "text"]))
    contents = {code: b" ".join(distinct_words(t)[:bytes_per_text] for t in own.text)[-dictionary_bytes:]
                for code, own in sample.groupby(lang)}
    return LanguageModel(tuple((code, contents[code]) for code in sorted(contents, key=lambda c: (-rows[c], c))
                               if len(contents[code]) >= 8))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf(RESULT)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    new = ["lang_pred", "score", "accepted"]
    carried = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new or c == text]
    return docs.select(*carried, predict(F.col(text)).alias("__found")).select(
        *carried, *[F.col(f"__found.{n}").alias(n) for n in new])
