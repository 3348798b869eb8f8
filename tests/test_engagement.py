"""Month normalising and the repeated-pair rule of the monthly buyer metrics."""

from estatelake.operators.engagement import clean_monthly_metrics, customer_engagement_by_month, normalize_year_month
from estatelake.schemas import CUSTOMER_MONTHLY_METRICS


def test_month_spellings(spark):
    months = ["2021-03", "2021/03", "2021-3", " 2021/3 ", "2021-13", "21-03", "2021-03-01", None, ""]
    df = spark.createDataFrame([(m,) for m in months], "m string")
    got = [r.v for r in df.select(normalize_year_month("m").alias("v")).collect()]
    assert got == ["2021-03", "2021-03", "2021-03", "2021-03", None, None, None, None, None]


def test_repeated_pairs_keep_largest_counters(spark):
    rows = [("C1", "2021-03", 2, 0, None), ("C1", "2021/03", 5, None, 1), ("C1", "2021-3", 1, 1, 0),
            (None, "2021-03", 9, 9, 9), ("C2", "bad", 1, 1, 1), ("C2", "2021-04", None, None, None)]
    df = spark.createDataFrame(rows, CUSTOMER_MONTHLY_METRICS)
    got = sorted(tuple(r) for r in clean_monthly_metrics(df).collect())
    assert got == [("C1", "2021-03", 5, 1, 1), ("C2", "2021-04", None, None, None)]


def test_activity_without_a_buyer_counts_in_the_sums_only(spark):
    rows = [("C1", "2021-03", 2, 1, 0), (None, "2021/3", 4, 2, 1), (None, "2021/3", 4, 2, 1), (None, "bad", 9, 9, 9)]
    metrics = spark.createDataFrame(rows, CUSTOMER_MONTHLY_METRICS)
    customers = spark.createDataFrame([("C1", "Investor")], "customer_id string, segment string")
    got = sorted(tuple(r) for r in customer_engagement_by_month(metrics, customers).collect())
    assert got == [("2021-03", "Investor", 1, 2, 1, 0, 0.5), ("2021-03", "unknown", 0, 8, 4, 2, 0.5)]
