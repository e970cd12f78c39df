"""Text quality as a Bradley-Terry ranking over surface features.

Training pairs every labelled document with some of the other label and fits weights so that the
logistic of the difference of their features says which is better. A document's strength is the
weighted sum of its features. The strength at the quantile that splits the labelled documents as
their labels do becomes the threshold, and the logistic of the distance to it is the score: 0.5 and more
means good.

Features are rates over the whole text, computed by SQL functions within the row: no identifier,
source or language enters. Null and empty texts have all features at zero and get a score like
any other text. Columns of the input that have the name of a result column are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefolio.llm.columns import let, words
from lakefolio.session import new_run_dir

#: Rows of the rarer label in a group of rows that are compared, about, and partners of each row.
GROUP, PARTNERS = 20, 8

FEATURES = ("log_words", "word_chars", "capitals", "symbols", "doubled_marks", "menu_marks",
            "letters", "sentence_ends", "distinct_words", "distinct_lines")


def text_features(text: Column) -> Column:
    """The features of a text as an array of doubles, in the order of ``FEATURES``."""
    filled = F.coalesce(text, F.lit(""))

    def chars(kind: str) -> Column:
        return F.length(F.regexp_replace(filled, f"[^{kind}]+", ""))

    def of(w: Column) -> Column:
        n, length = F.greatest(F.size(w), F.lit(1)), F.greatest(F.length(filled), F.lit(1))
        lines = F.split(filled, "\n")
        return F.array(*[x.cast("double") for x in (
            F.log1p(F.size(w)), F.least(F.length(filled) / n, F.lit(30)) / 10, chars(r"\p{Lu}") / length,
            F.sqrt(chars(r"#*$%&|<>{}=~^_\\") / length), F.sqrt(F.regexp_count(filled, F.lit(r"!!|\?\?")) / n),
            F.sqrt(F.regexp_count(filled, F.lit(r"\s\|\s")) / n), chars(r"\p{L}") / length,
            F.sqrt(F.regexp_count(filled, F.lit(r"[.!?](\s|$)")) / n),
            # distinct words grow more slowly than words: their logarithms compare texts of any length
            F.log1p(F.size(F.array_distinct(w))) / F.log1p(n), F.size(F.array_distinct(lines)) / F.size(lines))])

    return let(words(text), of)


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    threshold: float

    def score(self, features: Column) -> Column:
        strength = sum((F.get(features, F.lit(i)) * w for i, w in enumerate(self.weights)), F.lit(-self.threshold))
        return 1 / (1 + F.exp(-strength))


def pair_differences(rows: DataFrame, rarer: int, label: str = "quality") -> DataFrame:
    """``difference, better`` for pairs of a good and a poor row of ``rows`` (``id, label, x``).

    Rows are dealt into groups with about ``GROUP`` of the ``rarer`` label's rows. In a group each row of the
    commoner label meets ``PARTNERS`` of the other, in turn, so every row takes part and pairs grow with the rows.
    Every other difference is reversed, as the classifier wants both outcomes.
    """
    groups = max(1, rarer // GROUP)

    def of(good: bool) -> Column:
        chosen = F.col(label) == 1 if good else F.col(label) != 1
        return F.array_sort(F.collect_list(F.when(chosen, F.struct("id", "x"))))

    dealt = (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")).agg(of(True).alias("good"), of(False).alias("poor"))
             .where("size(good) > 0 AND size(poor) > 0"))
    most = F.greatest(F.size("good"), F.size("poor"))
    turns = dealt.withColumn("i", F.explode(F.sequence(F.lit(0), most * PARTNERS - 1)))
    # one step further in every turn, so that equal sizes bring other partners too
    good = F.get("good", ((F.col("i") + F.floor(F.col("i") / most)) % F.size("good")).cast("int"))
    pairs = turns.select(good["x"].alias("g"), F.get("poor", F.col("i") % F.size("poor"))["x"].alias("p"), (F.col("i") % 2).cast("double").alias("better"))
    return pairs.select(F.when(F.col("better") == 1, F.zip_with("g", "p", lambda g, p: g - p))
                        .otherwise(F.zip_with("g", "p", lambda g, p: p - g)).alias("difference"), "better")


def learn_quality(labelled: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Fit on every labelled row.

    ``labelled`` holds texts, ``labels`` a 0/1 label for some of them. Without both labels nothing can be
    ranked, and every text scores 0.5. Features are computed before labels are joined, so no text is shuffled.
    """
    spark = labelled.sparkSession
    known = labels.where(F.col(label).isNotNull()).select(key, label)
    work = new_run_dir(spark, "quality")
    (labelled.select(key, text_features(F.col(text)).alias("x")).join(known.hint("merge"), key)
     .select(F.col(key).cast("string").alias("id"), label, "x").write.parquet(work))
    rows = spark.read.parquet(work)
    total, good = rows.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    if good in (0, total):
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    pairs = pair_differences(rows, min(good, total - good), label).select(array_to_vector("difference").alias("features"), F.col("better").alias("label"))
    weights = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3).fit(pairs).coefficients.tolist()
    strength = rows.select(sum((F.get("x", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0)).alias("s"))
    # halfway between the last row that counts as poor and the next
    last = strength.agg(F.percentile_approx("s", 1 - good / total, 100_000)).first()[0]
    following = strength.where(F.col("s") > last).agg(F.min("s")).first()[0]
    return QualityModel(tuple(weights), last if following is None else (last + following) / 2)


def rank_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row."""
    carried = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("score", "predicted") or c == text]
    scored = docs.select(*carried, model.score(text_features(F.col(text))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
