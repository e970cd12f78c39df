"""Daily snapshot steps: profile defaults, holding shortfall, roll-forward, top-up picks.

These restate the daily holdings step as table operators: limits come from
the customer's grade, the change ratio is a parameter and picks are seeded
hashes, so every step is deterministic and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakefolio.functions.bands import (DEFAULT_GRADE, DEFAULT_RISK_LEVEL, GRADE_LIMITS,
                                       risk_name)

LIMIT_COLUMNS = [("min_cash", "bigint"), ("max_cash", "bigint"), ("min_etf", "int"),
                 ("max_etf", "int"), ("min_qty", "int"), ("max_qty", "int")]
UNIVERSE_CAP = 5000


def _limit(grade: Column, i: int, kind: str) -> Column:
    expr = None
    for g, lim in GRADE_LIMITS.items():
        if g == DEFAULT_GRADE:
            continue
        expr = F.when(grade == g, lim[i]) if expr is None else expr.when(grade == g, lim[i])
    return expr.otherwise(GRADE_LIMITS[DEFAULT_GRADE][i]).cast(kind)


def customer_profile_defaults(customers: DataFrame) -> DataFrame:
    """Default missing grade and risk level and attach the grade's limits.

    The lookups are a handful of fixed values, written as ``CASE`` expressions
    so no join is needed. Grades match exactly; an unknown grade keeps its text
    and gets the standard grade's limits.
    """
    grade = F.coalesce(F.col("customer_grade"), F.lit(DEFAULT_GRADE))
    level = F.coalesce(F.col("risk_profile_level"), F.lit(DEFAULT_RISK_LEVEL)).cast("int")
    return customers.select(
        "customer_id", "bas_dd", grade.alias("customer_grade"),
        level.alias("risk_profile_level"), risk_name(level).alias("risk_profile_name"),
        *[_limit(grade, i, kind).alias(name) for i, (name, kind) in enumerate(LIMIT_COLUMNS)])


def holding_shortfall(profiles: DataFrame, holdings: DataFrame) -> DataFrame:
    """How many ETFs each customer-date needs: to the grade minimum, and when buying."""
    counts = holdings.groupBy("customer_id", "bas_dd").agg(
        F.count_distinct("etf_code").alias("hold_cnt"))
    df = profiles.join(counts, ["customer_id", "bas_dd"], "left").withColumn(
        "hold_cnt", F.coalesce("hold_cnt", F.lit(0)).cast("bigint"))
    gap = F.col("min_etf") - F.col("hold_cnt")
    buy_one = F.when(F.col("hold_cnt") < F.col("max_etf"), 1).otherwise(0)
    return df.select("customer_id", "bas_dd", "customer_grade", "hold_cnt", "min_etf", "max_etf",
                     F.greatest(gap, F.lit(0)).cast("int").alias("add_min"),
                     F.greatest(gap, buy_one).cast("int").alias("add_if_buying"))


def latest_profile(profiles: DataFrame, run_date: str) -> DataFrame:
    """Each customer's profile row of its latest master date on or before ``run_date``."""
    others = [c for c in profiles.columns if c not in ("customer_id", "bas_dd")]
    best = (profiles.where(F.col("bas_dd") <= run_date).groupBy("customer_id")
            .agg(F.max(F.struct("bas_dd", *others)).alias("_p")))
    return best.select("customer_id", *[F.col(f"_p.{c}").alias(c) for c in ["bas_dd", *others]])


def roll_forward_snapshot(holdings: DataFrame, profiles: DataFrame, run_date: str,
                          ratio: float = 0.1) -> DataFrame:
    """Carry the previous day's holdings to ``run_date``: ``qty + trunc(qty * ratio)``
    clamped to the grade's quantity limits. Customers without a profile are dropped."""
    import datetime as _dt
    prev = (_dt.date.fromisoformat(run_date) - _dt.timedelta(days=1)).isoformat()
    prior = holdings.where((F.col("bas_dd") == prev) & F.col("qty").isNotNull())
    limits = latest_profile(profiles, run_date).select("customer_id", "min_qty", "max_qty")
    df = prior.join(limits, "customer_id", "inner")
    moved = F.col("qty") + (F.col("qty") * F.lit(ratio)).cast("bigint")
    clamped = F.least(F.col("max_qty"), F.greatest(F.col("min_qty"), moved))
    return df.select("customer_id", F.lit(run_date).alias("bas_dd"), "etf_code",
                     clamped.cast("bigint").alias("qty"))


def etf_universe(master: DataFrame, master_date: str, cap: int = UNIVERSE_CAP) -> DataFrame:
    """Distinct non-NULL codes of the ETF master on ``master_date``, ascending, at most ``cap``."""
    codes = (master.where((F.col("bas_dd") == master_date) & F.col("isu_cd").isNotNull())
             .select("isu_cd").distinct())
    return codes.orderBy("isu_cd").limit(cap)


def universe_as_of(master: DataFrame, run_date: str, cap: int = UNIVERSE_CAP) -> DataFrame:
    """The universe of the latest master date on or before ``run_date``."""
    dates = master.where(F.col("bas_dd") <= run_date).select(F.max("bas_dd").alias("d"))
    on_date = master.join(dates, master["bas_dd"] == dates["d"], "left_semi")
    codes = on_date.where(F.col("isu_cd").isNotNull()).select("isu_cd").distinct()
    return codes.orderBy("isu_cd").limit(cap)


def candidate_sets(shortfall: DataFrame, holdings: DataFrame, universe: DataFrame,
                   run_date: str) -> DataFrame:
    """Per needy customer of ``run_date``: the universe codes not yet held, as an array.

    The universe is capped at ``UNIVERSE_CAP`` codes, so it travels as one
    scalar-subquery array; each customer's set difference is then an array
    expression, with no join fan-out and no shuffle beyond the per-customer
    grouping of holdings.
    """
    needy = shortfall.where((F.col("bas_dd") == run_date) & (F.col("add_if_buying") > 0))
    held = (holdings.where(F.col("bas_dd") == run_date).groupBy("customer_id")
            .agg(F.collect_set("etf_code").alias("held")))
    codes = universe.select(F.array_sort(F.collect_list("isu_cd"))).scalar()
    df = needy.join(held, "customer_id", "left")
    held_arr = F.coalesce(F.col("held"), F.array().cast("array<string>"))
    return df.select("customer_id", "add_if_buying",
                     F.array_except(codes, held_arr).alias("candidates"))


def unowned_candidates(candidates: DataFrame) -> DataFrame:
    """One row per needy customer and universe code it does not hold."""
    return candidates.select("customer_id", F.explode("candidates").alias("etf_code"))


def sample_per_group(candidates: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded pick of ``min(add_if_buying, candidates)`` new codes per customer.

    Each candidate is ranked by ``xxhash64(seed, customer_id, code)``: the same
    seed and input give the same picks whatever the partitioning, and every
    candidate can be picked. The ranking sorts each customer's own candidate
    array, so no group is shuffled or windowed.
    """
    keyed = F.transform("candidates", lambda c: F.struct(
        F.xxhash64(F.lit(seed), F.col("customer_id"), c).alias("h"), c.alias("code")))
    picked = F.slice(F.array_sort(keyed), 1, F.greatest(F.col("add_if_buying"), F.lit(0)))
    return (candidates.where(F.col("add_if_buying") > 0)
            .select("customer_id", F.explode(picked).alias("_p"))
            .select("customer_id", F.col("_p.code").alias("etf_code")))


def top_up_holdings(carried: DataFrame, profiles: DataFrame, universe: DataFrame, run_date: str, seed: int = 42) -> DataFrame:
    """The ``carried`` positions of ``run_date`` plus newly picked codes, marked ``is_new``.

    A customer with fewer positions than the grade's minimum gets as many as are missing, and one below the
    maximum gets one, as far as ``universe`` (distinct ``isu_cd``) has codes left. The universe stands in a
    seeded order. Each customer walks it from a place of their own and takes the first codes they do not
    carry; as many steps as they carry and need positions are always enough, so no customer meets the whole
    universe. Quantities are drawn from the grade's range. All draws are hashes of seed, customer and code.
    """
    size = universe.count()
    # one row for each fund, so a single task can number them
    places = universe.select("isu_cd", (F.row_number().over(Window.orderBy(F.xxhash64(F.lit(seed), "isu_cd"), "isu_cd")) - 1).alias("place"))
    limits = latest_profile(profiles, run_date).select("customer_id", "min_etf", "max_etf", "min_qty", "max_qty")
    counts = carried.groupBy("customer_id").agg(F.count("*").alias("hold_cnt"))
    wanted = F.greatest(F.col("min_etf") - F.col("hold_cnt"), F.when(F.col("hold_cnt") < F.col("max_etf"), 1).otherwise(0))
    buyers = counts.join(limits, "customer_id").withColumn("wanted", wanted).where("wanted > 0")
    steps = F.sequence(F.lit(0), F.least(F.col("wanted") + F.col("hold_cnt"), F.lit(size)).cast("int") - 1)
    walk = buyers.select("*", F.explode(steps).alias("step")) if size else buyers.withColumn("step", F.lit(0)).limit(0)
    met = (walk.withColumn("place", F.pmod(F.xxhash64(F.lit(seed), "customer_id") + F.col("step"), F.lit(max(size, 1))).cast("int"))
           .join(places, "place").withColumnRenamed("isu_cd", "etf_code")
           .join(carried.select("customer_id", "etf_code"), ["customer_id", "etf_code"], "left_anti"))
    taken = met.withColumn("turn", F.row_number().over(Window.partitionBy("customer_id").orderBy("step"))).where("turn <= wanted")
    draw = F.pmod(F.xxhash64(F.lit(seed), "etf_code", "customer_id"), F.col("max_qty") - F.col("min_qty") + 1)
    new = taken.select("customer_id", F.lit(run_date).alias("bas_dd"), "etf_code", (F.col("min_qty") + draw).cast("bigint").alias("qty"),
                       F.lit(True).alias("is_new"))
    return carried.select("customer_id", "bas_dd", "etf_code", "qty", F.lit(False).alias("is_new")).unionByName(new)
