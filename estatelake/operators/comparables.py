"""Comparable sales: value a property by the most similar sold ones of its type and city.

The neighbours are exact, without comparing every property with every other.  Properties are first put
in an order that keeps those alike in size, price and year together (a Z-order curve).  Some neighbours in that
order give a distance within which the nearest ones must lie; the denser the market, the smaller it is.  The
differences in size, price and year add up to the distance, so candidates further away than that in one of them are out
of reach.  Properties are therefore looked up in a grid of the three whose cells are about as wide as the distance found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.operators.ordering import sliced

MARKET = ["property_type", "city"]
#: Sold properties before and after a property, in the order of likeness, that give the first distance.
NEARBY = 15
#: Grid levels: cells of level n are 2**-n wide, in logarithms of size and price and in twenty years.
FINEST = 14
#: Year cells of candidates without a year, and of all candidates, for properties without a year.
UNDATED, ANY = -2**62, -2**62 + 1
#: What the grid is made of, each in units of the distance.  No finite number has a logarithm of 710.
SIZE, PRICE, YEAR = "least(ln(size_sqm), 710)", "least(ln(list_price), 710)", "year_built / 20.0"


def _distance(other: Column) -> Column:
    """How far a candidate is from the property ``s``, in units of that property."""
    own = F.col("s")
    parts = [F.abs(other[c] - own[c]) / own[c] for c in ("size_sqm", "list_price")]
    return parts[0] + parts[1] + F.coalesce(F.abs(other["year_built"] - own["year_built"]) / 20.0, F.lit(1.0))


def _likeness() -> Column:
    """Position on a Z-order curve: the bits of the three coordinates in turn, highest first."""
    size, price, year = (f"cast(least(greatest(coalesce({value}, 0) * 1024, 0), {2**21 - 1}) AS bigint)"
                         for value in (f"{SIZE} + 1024", f"{PRICE} + 1024", YEAR))
    bits = " | ".join(f"shiftleft(shiftright(at.{c}, i) & 1L, 3 * i + {n})" for n, c in enumerate("xyz"))
    return F.expr(f"transform(array(struct({size} AS x, {price} AS y, {year} AS z)), "
                  f"at -> aggregate(sequence(0, 20), 0L, (curve, i) -> curve | {bits}))[0]")


def _cell(value: str) -> str:
    return f"floor(({value}) * pow(2, level))"


def _cells(low: str, high: str) -> str:
    return f"if({low} <= {high}, sequence({_cell(low)}, {_cell(high)}), array())"


def candidate_pairs(rows: DataFrame, neighbours: int) -> DataFrame:
    """Each property ``s`` with the sold ones ``c`` that may be among its nearest, and the ``reach`` these lie within.

    The pairs per property stay about the same however many properties a market has.
    """
    stored = sliced(rows.withColumn("likeness", _likeness()), MARKET, F.col("likeness"))

    # Sold properties nearby in that order bound the distance; one of them may be the property itself.
    part = Window.partitionBy("__slice", *MARKET)
    own = F.struct("property_id", "size_sqm", "list_price", "year_built")
    is_sold = F.col("sale_price").isNotNull()
    near = (stored.withColumn("nth_sold", F.count_if(is_sold).over(
                part.orderBy("likeness", "property_id").rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("near", F.collect_list(F.when(is_sold, own)).over(part.orderBy("nth_sold").rangeBetween(-NEARBY, NEARBY))))
    others = F.expr("filter(near, c -> c.property_id <> s.property_id)")
    subjects = (near.select(*MARKET, own.alias("s"), "near")
                .withColumn("reach", F.try_element_at(F.array_sort(F.transform(others, _distance)), F.lit(neighbours)))
                # What is left of it for each difference; an unknown year takes up 1.  The small term is for rounding.
                .withColumn("room", F.expr("coalesce(nanvl(reach, double('Infinity')), double('Infinity')) - if(s.year_built IS NULL, 1, 0) + 1e-9"))
                .withColumn("level", F.expr(f"if(room >= 1, 0, least({FINEST}, floor(-log2(room))))").cast("int"))
                .withColumn("dated", F.col("s.year_built").isNotNull())
                .drop("near"))

    # Of equal properties only the first few can be among the nearest.
    equal = Window.partitionBy(*MARKET, "size_sqm", "list_price", "year_built").orderBy("property_id")
    sold = (stored.where(is_sold).withColumn("nth", F.row_number().over(equal))
            .where(F.col("nth") <= neighbours + 1))
    levels = subjects.select("level", "dated").distinct()
    grid = (sold.crossJoin(F.broadcast(levels))  # at most 2 * (FINEST + 1) rows
            .select(*MARKET, "level", F.expr(_cell(SIZE)).alias("a"), F.expr(_cell(PRICE)).alias("b"),
                    F.expr(f"if(dated, coalesce({_cell(YEAR)}, {UNDATED}), {ANY})").alias("y"),
                    F.struct("property_id", "size_sqm", "list_price", "year_built", "sale_price").alias("c")))
    # No cell beyond the candidates' extremes is looked up.
    ends = stored.where(is_sold).agg(*[end(F.expr(c)).cast("double") for c in ("size_sqm", "list_price", YEAR)
                                       for end in (F.min, F.max)]).first()
    ends = [f"double('{end}')" if end is not None else "double(NULL)" for end in ends]

    def relative(column: str, low: str, high: str) -> Column:
        return F.expr(_cells(f"least(ln(if(room >= 1, {low}, greatest({column} * (1 - room), {low}))), 710)",
                             f"least(ln(least({column} * (1 + room), {high})), 710)"))

    year = "s.year_built / 20.0"
    years = F.expr(f"if(dated, concat({_cells(f'greatest({year} - room, {ends[4]})', f'least({year} + room, {ends[5]})')}, "
                   f"if(room >= 1, array({UNDATED}), array())), array({ANY}))")
    wanted = (subjects.withColumn("a", F.explode(relative("s.size_sqm", *ends[:2])))
              .withColumn("b", F.explode(relative("s.list_price", *ends[2:4]))).withColumn("y", F.explode(years))
              .drop("room", "dated"))
    return wanted.join(grid, [*MARKET, "level", "a", "b", "y"]).where("c.property_id <> s.property_id")


def comparable_sales(properties: DataFrame, deals: DataFrame, neighbours: int = 5) -> DataFrame:
    """Each clean property with its ``neighbours`` most similar sold ones, nearest first, and the value they suggest.

    The distance adds the relative differences in size and list price and a twentieth of the difference in years (1 if a
    year is unknown); ties go to the smaller property_id.  A candidate's price is that of its latest clean deal.
    ``estimated_price`` is the candidates' mean price per square metre times the property's size.
    """
    latest = F.max(F.struct("deal_date", "transaction_id", "deal_price"))
    sales = deals.groupBy("property_id").agg(latest.alias("sale")).select("property_id", F.col("sale.deal_price").alias("sale_price"))
    rows = (properties.select("property_id", *MARKET, "size_sqm", "list_price", "year_built").join(sales, "property_id", "left"))
    nearest = Window.partitionBy("s.property_id").orderBy("distance", "c.property_id")
    found = (candidate_pairs(rows, neighbours)
             .withColumn("distance", _distance(F.col("c"))).where("reach IS NULL OR distance <= reach")
             .withColumn("comparable_rank", F.row_number().over(nearest)).where(F.col("comparable_rank") <= neighbours))
    per_sqm = F.avg(F.col("c.sale_price") / F.col("c.size_sqm")).over(Window.partitionBy("s.property_id"))
    return found.select(F.col("s.property_id"), "comparable_rank", F.col("c.property_id").alias("comparable_id"), "distance",
                        F.col("c.sale_price").alias("sale_price"), (per_sqm * F.col("s.size_sqm")).alias("estimated_price"))
