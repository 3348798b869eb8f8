"""The estimated chances against what happened, and against inputs without any later rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from estatelake.operators.cleaners import clean_customers, clean_deals
from estatelake.operators.propensity import purchase_propensity
from estatelake.schemas import CUSTOMER_MONTHLY_METRICS, INTERACTIONS
from estatelake.sources.inputs import read_input
from tests.builders import customers, deal, deals, frame
from tests.conftest import data_dir

CUTOFF = dt.date(2025, 10, 1)


def chance_of_order(score: pd.Series, bought: pd.Series) -> float:
    ranks, hits = score.rank(), bought.sum()
    return (ranks[bought].sum() - hits * (hits + 1) / 2) / (hits * (len(bought) - hits))


def test_chances_are_calibrated_ordered_and_blind_to_the_future(spark):
    raw = {name: read_input(spark, data_dir("sf0.01"), name) for name in ("customers", "deals", "interactions", "customer_monthly_metrics")}
    buyers = clean_customers(raw["customers"])
    scored = purchase_propensity(buyers, raw["deals"], raw["interactions"], raw["customer_monthly_metrics"], CUTOFF)
    # Plain columns only: functions of the fitted model can't always be sent to the tasks.
    assert "UDF" not in scored._jdf.queryExecution().optimizedPlan().toString()
    found = scored.toPandas()
    assert len(found) == buyers.count() and found.propensity.between(0, 1).all()
    earlier = clean_deals(raw["deals"]).where(F.col("deal_date") < F.lit(CUTOFF)).groupBy("customer_id").count().toPandas()
    count = found.merge(earlier, "left", "customer_id")["count"].fillna(0)
    share = found.bought.mean()
    loss = -np.log(np.where(found.bought, found.propensity, 1 - found.propensity)).mean()
    assert loss <= -(share * np.log(share) + (1 - share) * np.log(1 - share))
    assert chance_of_order(found.propensity, found.bought) >= chance_of_order(count, found.bought) - 0.01

    past = purchase_propensity(buyers, raw["deals"].where(F.col("deal_date") < F.lit(CUTOFF)),
                               raw["interactions"].where(F.col("interaction_time") < F.lit(CUTOFF)),
                               raw["customer_monthly_metrics"].where("year_month < '2025-10'"), CUTOFF).toPandas()
    assert not past.bought.any()
    both = found.merge(past, on="customer_id")
    assert len(both) == len(found) and (both.propensity_x - both.propensity_y).abs().max() < 1e-7


@pytest.mark.parametrize("day", [None, dt.date(2025, 10, 1), dt.date(2025, 12, 29), dt.date(2025, 12, 30)])
def test_without_a_past_everybody_has_the_same_chance(spark, day):
    buyers = clean_customers(customers(spark, [{"customer_id": c, "age": 40} for c in "ab"]))
    found = purchase_propensity(buyers, deals(spark, [deal(customer_id="a", deal_date=day)]), frame(spark, INTERACTIONS, []),
                                frame(spark, CUSTOMER_MONTHLY_METRICS, []), CUTOFF).collect()
    assert {r.customer_id: r.bought for r in found} == {"a": day in (dt.date(2025, 10, 1), dt.date(2025, 12, 29)), "b": False}
    assert len({r.propensity for r in found}) == 1 and 0 < found[0].propensity < 1
