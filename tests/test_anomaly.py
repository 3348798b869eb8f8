"""Deal anomaly flags against a brute-force pandas computation, and a planted outlier."""

import math

import pandas as pd
import pytest

from estatelake.operators.anomaly import deal_anomalies
from estatelake.plans.common import fact_from_folder
from tests.builders import D
from tests.conftest import data_dir


def blend(own: tuple[int, float, float], wider: tuple[int, float, float], weight: int) -> tuple[int, float, float]:
    """Number, mean and variance where ``weight`` values like the wider ones, or all of these, join the own ones."""
    parts = [(size, *rest) for size, (n, *rest) in ((own[0], own), (min(weight, wider[0]), wider)) if n]
    total = sum(n for n, _, _ in parts)
    mean = sum(n * m for n, m, _ in parts) / total
    return own[0] + wider[0], mean, sum(n * (v + (m - mean) ** 2) for n, m, v in parts) / total


def spread(values: pd.Series) -> tuple[int, float, float]:
    return values.count(), values.mean(), values.var(ddof=0)


def brute_force(pdf: pd.DataFrame, weight: int) -> dict:
    log_price = pdf["deal_price"].map(lambda p: math.log(p) if p and p > 0 else float("nan"))
    ratio = pdf["commission_amount"] / pdf["deal_price"]
    kind, city, agent = (pdf[c].fillna("\0null") for c in ("property_type", "city", "agent_id"))
    out = {"price": {}, "commission": {}}

    def score(name, values, own, wider):
        _, mean, variance = blend(spread(values[own]), wider, weight)
        z = (values[own] - mean) / math.sqrt(variance) if variance > 0 else values[own] * float("nan")
        out[name] |= dict(zip(pdf["transaction_id"][own], z))

    for k, c in set(zip(kind, city)):
        own = (kind == k) & (city == c)
        score("price", log_price, own, blend(spread(log_price[(kind == k) & ~own]), spread(log_price[kind != k]), weight))
    for a in set(agent):
        score("commission", ratio, agent == a, spread(ratio[agent != a]))
    return out


def test_scores_match_brute_force(spark):
    fact = fact_from_folder(spark, data_dir("sf0.01"))
    got = deal_anomalies(fact).toPandas()
    want = brute_force(fact.toPandas(), 20)
    for _, r in got.iterrows():
        for name, col in (("price", "price_zscore"), ("commission", "commission_zscore")):
            w = want[name][r.transaction_id]
            if math.isnan(w):
                assert pd.isna(r[col])
            else:
                assert r[col] == pytest.approx(w, rel=1e-6, abs=1e-9)
    assert got["is_anomaly"].equals(got["price_anomaly"] | got["commission_anomaly"])


def test_planted_outlier_is_flagged(spark):
    # Made-up deals: 40 ordinary sales of one type in one city, and one sold at a hundred times the price.
    rows = [(f"T{i}", "A1", "villa", "x", D(2020, 1, 1), 1_000_000.0 + 1000 * i, 20_000.0) for i in range(40)]
    rows.append(("T99", "A1", "villa", "x", D(2020, 1, 1), 100_000_000.0, 2_000_000.0))
    fact = spark.createDataFrame(rows, "transaction_id string, agent_id string, property_type string, city string, "
                                       "deal_date date, deal_price double, commission_amount double")
    flagged = {r.transaction_id for r in deal_anomalies(fact).filter("price_anomaly").collect()}
    assert flagged == {"T99"}


def test_deals_of_small_groups_are_compared_with_wider_ones(spark):
    # Made-up deals: 60 ordinary sales, and single ones in another city, of another type and by another agent.
    rows = [(f"T{i}", "A1", "villa", "x", D(2020, 1, 1), 1_000_000.0 + 1000 * i, 20_000.0) for i in range(60)]
    rows += [("city", "A1", "villa", "y", D(2020, 1, 1), 100_000_000.0, 2_000_000.0),
             ("type", "A1", "castle", "x", D(2020, 1, 1), 100_000_000.0, 2_000_000.0),
             ("usual", "A3", "villa", "z", D(2020, 1, 1), 1_010_000.0, 20_000.0),
             ("agent", "A2", "villa", "x", D(2020, 1, 1), 1_000_000.0, 500_000.0)]
    fact = spark.createDataFrame(rows, "transaction_id string, agent_id string, property_type string, city string, "
                                       "deal_date date, deal_price double, commission_amount double")
    found = deal_anomalies(fact).collect()
    assert {r.transaction_id for r in found if r.price_anomaly} == {"city", "type"}
    assert {r.transaction_id for r in found if r.commission_anomaly} == {"agent"}
    assert all(r.price_zscore is not None and r.commission_zscore is not None for r in found)


def test_one_more_deal_hardly_changes_the_scores(spark):
    # Made-up deals: a dear city whose number of deals grows past the weight of its property type.
    def scores(n):
        rows = [(f"T{i}", "A1", "villa", "x", D(2020, 1, 1), 1_000_000.0 + 10_000 * (i % 50), 20_000.0) for i in range(200)]
        rows += [(f"Y{i}", "A1", "villa", "y", D(2020, 1, 1), 3_000_000.0 + 30_000 * (i % 5), 60_000.0) for i in range(n)]
        fact = spark.createDataFrame(rows, "transaction_id string, agent_id string, property_type string, city string, "
                                           "deal_date date, deal_price double, commission_amount double")
        return {r.transaction_id: r.price_zscore for r in deal_anomalies(fact).collect()}

    before, after = scores(19), scores(20)
    assert all(abs(after[i] - z) < 0.1 for i, z in before.items())
