"""As-of valuation agrees with same-date valuation wherever same-date prices exist."""

import pytest
from pyspark.sql import functions as F

from lakefolio.jobs import portfolio


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_asof_equals_daily_on_priced_master_dates(spark, request, folder):
    root = request.getfixturevalue(folder)
    daily = portfolio.customer_portfolio_daily(spark, root)
    asof = portfolio.customer_portfolio_asof(spark, root)
    unpriced = (daily.where(F.col("etf_code").isNotNull() & F.col("tdd_clsprc").isNull())
                .select("bas_dd", "customer_id").distinct())
    d = daily.join(unpriced, ["bas_dd", "customer_id"], "left_anti")
    a = (asof.join(daily.select("bas_dd", "customer_id").distinct(), ["bas_dd", "customer_id"], "left_semi")
         .join(unpriced, ["bas_dd", "customer_id"], "left_anti").select(*d.columns))
    assert d.exceptAll(a).count() == 0 and a.exceptAll(d).count() == 0


def test_asof_covers_every_snapshot_date(spark, sf001):
    asof = portfolio.customer_portfolio_asof(spark, sf001)
    assert asof.select("bas_dd").distinct().count() > 2
    assert asof.groupBy("bas_dd", "customer_id", "etf_code").count().where("count > 1").count() == 0
