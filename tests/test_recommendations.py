"""Recommended properties against a count of all pairs of another buyer and a shared property."""

import datetime as dt
import random

from estatelake.operators.engagement import recommend_properties
from estatelake.schemas import INTERACTIONS
from tests.builders import deal, deals, frame, listings
from tests.test_plans import plan_of


def test_recommendations_equal_counting_all_pairs(spark):
    pick = random.Random(4)
    seen = [("busy", f"P{i:02}") for i in range(0, 30, 2)]
    seen += [(f"C{pick.randrange(12)}", f"P{min(pick.randrange(40), 29):02}") for _ in range(90)] + [(None, "P01"), ("C1", None)]
    at = dt.datetime(2020, 1, 1)
    events = frame(spark, INTERACTIONS, [{"interaction_id": f"I{i}", "customer_id": c, "property_id": p, "interaction_time": at, "received_at": at}
                                         for i, (c, p) in enumerate(seen)])
    flag = {f"P{i:02}": (None, 0, 0, 1)[i % 4] for i in range(28)}
    offers = listings(spark, [{"listing_id": p, "property_id": p, "sold_flag": sold} for p, sold in flag.items()])
    bought = {("C2", "P04"), ("C3", "P05"), (None, "P06")}
    sales = deals(spark, [deal(transaction_id=str(i), customer_id=c, property_id=p) for i, (c, p) in enumerate(sorted(bought, key=str))])
    known = {}
    for c, p in seen:
        if c and p:
            known.setdefault(c, set()).add(p)
    want = set()
    for me, mine in known.items():
        score = {}
        for candidate in {p for p, sold in flag.items() if sold != 1} - mine - {p for c, p in bought if c == me}:
            score[candidate] = sum(len(mine & theirs) for other, theirs in known.items() if other != me and candidate in theirs)
        best = sorted((-n, p) for p, n in score.items() if n)[:5]
        want |= {(me, rank, p, -n) for rank, (n, p) in enumerate(best, 1)}
    assert {tuple(r) for r in recommend_properties(events, offers, sales, k=5, chunk=4).collect()} == want


def test_pairs_are_not_moved_to_find_the_unsold_ones(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(spark, recommend_properties(frame(spark, INTERACTIONS, []).repartition(2), listings(spark, [{}]), deals(spark, [deal()])))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(customer_id#" in plan and "hashpartitioning(candidate#" not in plan
