"""Sales figures at every level of detail, with exact medians.

Most of the cells belong to a single month.  Deals are moved to their month once, and everything about the
month's cells is computed there.  The cells over all months are few but large: buyers are counted
where all deals of a buyer lie, and medians are looked for in the one or two price bands that hold them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.operators.sizing import broadcast_if_bounded

CUBE_DIMENSIONS = ("year_month", "property_city", "property_type", "income_band")
#: Price bands per doubling.
BANDS = 64
#: Up to this many price bands that hold a median are sent to every task.
MAX_BROADCAST_BANDS = 500_000


def _cells(of_month: bool | None = None) -> list[Column]:
    """One cell per subset of the dimensions, those outside it being NULL; only subsets with, or without, the month if given."""
    cells = []
    for used in product((True, False), repeat=len(CUBE_DIMENSIONS)):
        if of_month in (None, used[0]):
            names = [name for name, use in zip(CUBE_DIMENSIONS, used, strict=True) if use]
            cells.append(F.struct(F.lit("+".join(names) or "all").alias("grouped_by"), *[
                (F.col(name) if use else F.lit(None).cast("string")).alias(name)
                for name, use in zip(CUBE_DIMENSIONS, used, strict=True)]))
    return cells


def _each(cells: list[Column]) -> Column:
    return F.explode(F.array(*cells)).alias("cell")


def _buyers(fact: DataFrame) -> DataFrame:
    """The number of distinct buyers of each cell.

    A buyer's cells are gathered as sets, one per subset.  As the rows lie by month, or by buyer, that takes no
    further shuffle.
    """
    bought = fact.where("customer_id IS NOT NULL").select(*CUBE_DIMENSIONS, "customer_id")

    def cells_of_buyers(rows: DataFrame, keys: list[str], of_month: bool) -> DataFrame:
        return rows.groupBy(*keys).agg(F.concat(*[F.collect_set(cell) for cell in _cells(of_month)]).alias("cells"))

    monthly = cells_of_buyers(bought.repartition("year_month"), ["year_month", "customer_id"], True)
    overall = cells_of_buyers(bought.drop("year_month").withColumn("year_month", F.lit(None).cast("string"))
                              .distinct().repartition("customer_id"), ["customer_id"], False)
    return (monthly.select("year_month", F.explode("cells").alias("cell")).groupBy("year_month", "cell").agg(F.count("*").alias("buyers"))
            .drop("year_month")
            .union(overall.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("buyers"))))


def _monthly_medians(fact: DataFrame) -> DataFrame:
    """The exact median price of each cell of a single month, from the cell's sorted prices."""
    prices = (fact.select(*CUBE_DIMENSIONS, "deal_price").repartition("year_month")
              .groupBy(*CUBE_DIMENSIONS).agg(F.collect_list("deal_price").alias("prices"))
              .select("year_month", _each(_cells(True)), "prices")
              .groupBy("year_month", "cell").agg(F.sort_array(F.flatten(F.collect_list("prices"))).alias("prices")))
    n = F.size("prices")
    lower, upper = (F.get("prices", F.floor(position).cast("int")) for position in ((n - 1) / 2, n / 2))
    return prices.where(n > 0).select("cell", ((lower + upper) / 2).alias("median_price"))


def _overall_medians(fact: DataFrame) -> DataFrame:
    """The exact median price of each cell over all months.

    Deals are counted per price band first.  Only the prices of the one or two bands that hold a cell's middle are
    then put in order, so no task orders all prices of a large cell.
    """
    others = CUBE_DIMENSIONS[1:]
    rows = fact.select(*others, "deal_price", F.floor(F.log2("deal_price") * BANDS).alias("band"))
    rows = rows.withColumn("year_month", F.lit(None).cast("string"))
    cell = Window.partitionBy("cell")
    earlier = (Window.unboundedPreceding, -1)
    total = F.sum("n").over(cell)
    bands = (rows.groupBy(*others, "band").agg(F.count("*").alias("n")).withColumn("year_month", F.lit(None).cast("string"))
             .select(_each(_cells(False)), "band", "n").groupBy("cell", "band").agg(F.sum("n").alias("n"))
             .select("cell", "band", F.col("n").alias("in_band"),
                     F.coalesce(F.sum("n").over(cell.orderBy("band").rowsBetween(*earlier)), F.lit(0)).alias("below"),
                     F.floor((total + 1) / 2).alias("lower"), F.floor(total / 2 + 1).alias("upper"))
             .where("below < upper AND below + in_band >= lower"))
    before = F.col("below") + F.coalesce(
        F.sum("n").over(Window.partitionBy("cell", "band").orderBy("deal_price").rowsBetween(*earlier)), F.lit(0))

    def at(position: str) -> Column:
        return F.max(F.when((F.col("before") < F.col(position)) & (F.col("before") + F.col("n") >= F.col(position)),
                            F.col("deal_price")))

    kept = ["cell", "band", "below", "lower", "upper"]
    return (rows.select(_each(_cells(False)), "band", "deal_price")
            .join(broadcast_if_bounded(bands, MAX_BROADCAST_BANDS), ["cell", "band"])
            .groupBy(*kept, "deal_price").agg(F.count("*").alias("n")).withColumn("before", before)
            .groupBy("cell").agg(((at("lower") + at("upper")) / 2).alias("median_price")))


def sales_cube(fact: DataFrame) -> DataFrame:
    """Deals, revenue, distinct buyers and median price for each subset of month, city, property type and income band.

    ``grouped_by`` names the subset, ``all`` being the empty one.  NULL is a value of its own, so a NULL
    dimension within the subset is a group, and one outside it means all values.  The fact is read several times:
    pass a stored one.
    """
    totals = (fact.groupBy(*CUBE_DIMENSIONS).agg(F.count("*").alias("deals"), F.sum("deal_price").alias("revenue"))
              .select(_each(_cells()), "deals", "revenue")
              .groupBy("cell").agg(F.sum("deals").alias("deals"), F.sum("revenue").alias("revenue")))
    medians = _monthly_medians(fact).union(_overall_medians(fact))
    return (totals.join(_buyers(fact), "cell", "left").join(medians, "cell", "left")
            .select("cell.*", "deals", "revenue", F.coalesce("buyers", F.lit(0)).alias("buyers"), "median_price"))
