"""Products followed from week to week, over the archive and the new facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.calendar import iso_year
from shelfscope.operators.grading import DEFAULT_RULES, Rule, grade
from shelfscope.operators.stats import exact_sum, product_weeks, scoped

#: Metrics whose level, not change, is graded.
LEVELS = ("Net_PPM", "PPM", "Contribution_Margin", "Fill_Rate_Sourceable", "SoROOS_Pct")


def revenue_drivers(facts: DataFrame, archive: DataFrame) -> DataFrame:
    """Splits each week's revenue change of a vendor, and of the portfolio, into
    traffic, conversion, price, products gained, products lost and the rest.

    Revenue is views x units per view x revenue per unit; the three factors
    change one after the other, so the parts add up to the change. A product
    counts for the vendor of the row that gives its revenue, so one that changes
    vendor is lost to the one and gained by the other. Only weeks that follow a
    week with revenue appear."""
    known = product_weeks(facts, archive, ["Ordered_Revenue", "Ordered_Units", "Glance_Views"])

    def of(metric: str, column: str):
        return F.max(F.when(F.col("metric") == metric, F.col(column)))

    products = known.groupBy("ASIN", "monday").agg(
        of("Ordered_Revenue", "value").alias("r"), of("Ordered_Units", "value").alias("u"), of("Glance_Views", "value").alias("g"),
        of("Ordered_Revenue", "Vendor_Code").alias("Vendor_Code")).filter(F.col("r").isNotNull())
    figures, none = F.struct("r", "u", "g"), F.lit(None).cast("struct<r: double, u: double, g: double>")
    # Each row counts for its own week and as the week before the next one: one grouping instead of a join.
    twice = scoped(products).select("scope", "ASIN", F.inline(F.array(
        F.struct(F.col("monday"), figures.alias("now"), none.alias("before")),
        F.struct(F.date_add("monday", 7).alias("monday"), none.alias("now"), figures.alias("before")))))
    pairs = twice.groupBy("scope", "ASIN", "monday").agg(F.max("now").alias("now"), F.max("before").alias("before"))

    r, u, g, r0, u0, g0 = (F.col(f"{side}.{c}") for side in ("now", "before") for c in "rug")
    sells, sold = F.coalesce(r > 0, F.lit(False)), F.coalesce(r0 > 0, F.lit(False))
    compared = sells & sold & F.coalesce(u.isNotNull() & g.isNotNull() & (u0 > 0) & (g0 > 0), F.lit(False))
    difference = F.coalesce(r, F.lit(0.0)) - F.coalesce(r0, F.lit(0.0))
    parts = {
        "traffic": F.when(compared, r0 * (g / g0 - 1)),
        "conversion": F.when(compared, r0 * (u / u0 - g / g0)),
        "price": F.when(compared, r - r0 * u / u0),
        "gained": F.when(sells & ~sold, difference),
        "lost": F.when(sold & ~sells, difference),
        "other": F.when(~compared & (sells == sold), difference),
    }
    sums = pairs.groupBy("scope", "monday").agg(
        exact_sum(r).alias("revenue"), exact_sum(r0).alias("previous_revenue"), exact_sum(difference).alias("revenue_change"),
        *[F.coalesce(exact_sum(part), F.lit(0.0)).alias(name) for name, part in parts.items()])
    return sums.filter(F.col("revenue").isNotNull() & F.col("previous_revenue").isNotNull()).select(
        "scope", iso_year(F.col("monday")).alias("Week_Year"), F.weekofyear("monday").alias("Week_Number"),
        "revenue", "previous_revenue", "revenue_change", *parts)


def red_spells(facts: DataFrame, archive: DataFrame, rules: dict[str, Rule] = {m: DEFAULT_RULES[m] for m in LEVELS}) -> DataFrame:
    """One row per unbroken run of RED weeks of a product and metric.

    Weeks without a value don't end a spell, an AMBER or GREEN week does. A
    spell is ``open`` while no value has followed it; ``worst_value`` is the
    value furthest on the bad side, and the vendor that of the last RED week."""
    known = product_weeks(facts, archive, list(rules))
    red, worst = F.lit(False), F.min("value")
    for metric, rule in rules.items():
        red = F.when(F.col("metric") == metric, grade(F.col("value"), rule) == "RED").otherwise(red)
        if not rule.higher_is_better:
            worst = F.when(F.col("metric") == metric, F.max("value")).otherwise(worst)
    so_far = Window.partitionBy("ASIN", "metric").orderBy("monday")  # a row per week
    graded = known.withColumn("red", red).withColumn("spell", F.count_if(~F.col("red")).over(so_far)).withColumn("next", F.lead("monday").over(so_far))
    return graded.filter("red").groupBy("ASIN", "metric", "spell").agg(
        F.min("monday").alias("first_week"), F.max("monday").alias("last_week"), F.count("*").alias("weeks"),
        F.bool_or(F.col("next").isNull()).alias("open"), worst.alias("worst_value"), F.max_by("Vendor_Code", "monday").alias("Vendor_Code")).drop("spell")
