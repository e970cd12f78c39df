"""Line-first cleaning: drop lines that are not prose, then documents that lost too much.

Every line is judged on its own by three rules. The text that remains is the cleaned
text; a document whose removed lines hold more than a set share of its characters is
rejected, as are documents that fail the whole-text base rules (too short, or mostly
repeated word windows). All of it is built from SQL functions within one row, so the
operator needs no shuffle and a long document costs only its own length.

Null and empty texts have no words and are rejected by the length rule. Rows are judged
independently, so repeated rows get equal results. Columns of the input that have the
name of a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefolio.llm.columns import let, total, words

#: A sentence end: a closing mark, perhaps quotes or brackets, then white space or the line's end.
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]]*(\s|$)"
#: Marks that set off the entries of a menu, a breadcrumb or a table row.
MENU_MARK = r"(^|\s)[|»›>•·/]+(\s|$)"
#: Words that carry decoration rather than punctuation: doubled or symbol endings.
DECORATED_WORD = r"(!!+|\?\?+|[#*$%&|<>]{2,})(\s|$)"
#: Phrases of page furniture, matched in any case.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|accept (all )?cookies|use of cookies|cookie policy|privacy policy"
    r"|terms of (use|service)|enable javascript|lorem ipsum|click here|sign up for|log in to)\b")
#: A line this long is prose that mentions such a phrase, not page furniture.
BOILERPLATE_WORDS = 40
#: A line of fewer words may stand without a sentence end: a heading or a cut-off end.
HEADING_WORDS = 12


def line_fault(line: Column) -> Column:
    """The first rule that a line fails: ``navigation``, ``punctuation`` or ``boilerplate``; else null."""
    def judged(n: Column) -> Column:
        return (F.when(n == 0, F.lit(None).cast("string"))
                .when(F.regexp_count(line, F.lit(MENU_MARK)) * 4 > n, "navigation")
                .when(F.regexp_count(line, F.lit(DECORATED_WORD)) * 4 > n, "punctuation")
                .when((n >= HEADING_WORDS) & ~line.rlike(SENTENCE_END), "punctuation")
                .when((n <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE), "boilerplate"))
    return let(F.size(words(line)), judged)


def repeated_window_words(word_array: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    def starts(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - width),
            lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("h"), i.alias("i")))
        return let(F.sort_array(windows), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        return total(F.transform(at, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - x, F.lit(width)))))

    return F.when(F.size(word_array) > width, let(starts(word_array), covered)).otherwise(F.lit(0).cast("long"))


def base_measures(text: Column) -> Column:
    """Whole-text counts as a struct: words, their characters, symbols, repeated lines and windows."""
    filled = F.coalesce(text, F.lit(""))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(filled, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(F.filter(F.split(filled, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words")))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5,
                min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add the base counts, the cleaned text and the verdict to every row.

    New columns: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``,
    ``clean_text`` (the lines that pass, in order), ``lost_share`` (characters of removed lines
    over all characters in lines; 0 for an empty text) and ``kept``.
    """
    judged = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                         lambda x: F.struct(x.alias("line"), line_fault(x).alias("fault")))
    good = let(judged, lambda j: F.struct(
        F.concat_ws("\n", F.transform(F.filter(j, lambda x: x["fault"].isNull()), lambda x: x["line"])).alias("text"),
        total(F.transform(j, lambda x: F.length(x["line"]))).alias("chars"),
        total(F.transform(F.filter(j, lambda x: x["fault"].isNotNull()), lambda x: F.length(x["line"]))).alias("lost")))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    new = [*names, "base_failed", "clean_text", "lost_share", "kept"]
    carried = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new or c == text]
    found = docs.select(*carried, base_measures(F.col(text)).alias("__base"), good.alias("__good"))
    base, lines = F.col("__base"), F.col("__good")
    failed = (base["n_words"] < min_words) | (100 * base["n_repeat_words"] > max_repeat_percent * base["n_words"])
    lost = F.when(lines["chars"] > 0, lines["lost"] / lines["chars"]).otherwise(F.lit(0.0))
    return found.select(*carried, *[base[n].alias(n) for n in names], failed.alias("base_failed"),
                        lines["text"].alias("clean_text"), lost.alias("lost_share"),
                        (~failed & (lost <= max_lost)).alias("kept"))
