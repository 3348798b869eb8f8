"""Subtotals and medians against plain Python."""

import random
from itertools import combinations
from statistics import median

from estatelake.operators.cube import CUBE_DIMENSIONS, sales_cube
from tests.test_plans import plan_of


def test_cube_equals_plain_python_with_nulls_and_ties(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["2020-01", "2020-02"]), pick.choice(["rome", None]), pick.choice(["flat", "villa", None]), "low",
             pick.choice(["C1", "C2", "C3", None]), pick.choice([0.5, 7.0, 7.0, 9.0, 1e6 + pick.randrange(9), 3e9])) for _ in range(157)]
    want = {}
    for n in range(5):
        for used in combinations(range(4), n):
            name = "+".join(CUBE_DIMENSIONS[i] for i in used) or "all"
            groups = {}
            for row in rows:
                groups.setdefault(tuple(row[i] if i in used else None for i in range(4)), []).append(row)
            want |= {(name, *cell): (len(own), sum(r[5] for r in own), len({r[4] for r in own} - {None}), median(r[5] for r in own))
                     for cell, own in groups.items()}
    fact = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUBE_DIMENSIONS) + ", customer_id string, deal_price double")
    assert {tuple(r)[:5]: tuple(r)[5:] for r in sales_cube(fact).collect()} == want


def test_cube_of_nothing_is_empty(spark):
    fact = spark.createDataFrame([], ", ".join(f"{c} string" for c in CUBE_DIMENSIONS) + ", customer_id string, deal_price double")
    assert sales_cube(fact).isEmpty()


def test_no_shuffle_moves_a_row_per_cell_and_buyer(spark):
    fact = spark.createDataFrame([("2020-01", "rome", "flat", "low", "C1", 5.0)],
                                 ", ".join(f"{c} string" for c in CUBE_DIMENSIONS) + ", customer_id string, deal_price double")
    shuffles = [line for line in plan_of(spark, sales_cube(fact)).splitlines() if "hashpartitioning(" in line]
    assert shuffles and not [line for line in shuffles if "cell#" in line and "customer_id#" in line]
