"""4-5-4 fiscal profitability over canonical sales rows.

Money is summed as decimals and turned into doubles only after dividing, so
results do not depend on how rows are spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.calendar import fiscal_fields

FISCAL = ["Fiscal_Year", "Fiscal_Week", "Fiscal_Month", "Fiscal_Quarter"]
_DEC = "decimal(38,10)"


def filter_listed(sales: DataFrame, listed: DataFrame | None) -> DataFrame:
    """Keep rows whose trimmed, upper-cased ASIN is listed; no list or an empty
    list keeps everything (the emptiness test reads one row)."""
    if listed is None:
        return sales
    keys = listed.select(F.upper(F.trim("ASIN")).alias("__k")).distinct()
    if keys.isEmpty():
        return sales
    return sales.join(keys, F.upper(F.trim(sales["ASIN"])) == keys["__k"], "left_semi")


def fiscal_enrich(sales: DataFrame) -> DataFrame:
    f = fiscal_fields(F.col("Snapshot_Date"))
    return sales.select(
        "ASIN", "SKU", "Snapshot_Date", "Product_Title", "Ordered_Revenue", "Ordered_Units",
        F.coalesce("CCOGS", F.lit(0.0)).alias("CCOGS"), F.coalesce("Promotional_Rebates", F.lit(0.0)).alias("Promotional_Rebates"),
        "source_file", *[f[k].alias(k) for k in FISCAL],
    )


def _money_aggs() -> list:
    rev = F.col("Ordered_Revenue").cast(_DEC)
    reb = F.coalesce(F.col("Promotional_Rebates"), F.lit(0.0)).cast(_DEC)
    cogs = F.coalesce(F.col("CCOGS"), F.lit(0.0)).cast(_DEC)
    return [
        F.sum(rev).alias("__rev"), F.sum("Ordered_Units").alias("Ordered_Units"), F.sum(cogs).alias("__cogs"),
        F.sum(reb).alias("__reb"), F.sum(rev - reb - cogs).alias("__gp"), F.sum(rev - reb).alias("__ns"),
    ]


def _ratio(num, den, scale=1.0):
    return F.when(den != 0, (num.cast("double") * scale) / den.cast("double"))


def _margin_columns() -> list:
    return [
        F.col("__rev").cast("double").alias("Ordered_Revenue"), "Ordered_Units",
        F.col("__cogs").cast("double").alias("CCOGS"), F.col("__reb").cast("double").alias("Promotional_Rebates"),
        F.col("__gp").cast("double").alias("Gross_Profit"),
        _ratio(F.col("__gp"), F.col("__rev"), 100.0).alias("Gross_Margin_Pct"),
        _ratio(F.col("__gp"), F.col("Ordered_Units")).alias("Unit_Margin"),
        _ratio(F.col("__rev"), F.col("Ordered_Units")).alias("Avg_Selling_Price"),
    ]


def profitability_daily(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("ASIN", "SKU", "Snapshot_Date").agg(*_money_aggs())
    return agg.select("ASIN", "SKU", "Snapshot_Date", *_margin_columns())


def profitability_fiscal(sales: DataFrame) -> DataFrame:
    agg = fiscal_enrich(sales).groupBy("ASIN", "SKU", *FISCAL).agg(*_money_aggs())
    return agg.select("ASIN", "SKU", *FISCAL, *_margin_columns())


def net_margin_weekly(sales: DataFrame) -> DataFrame:
    e = fiscal_enrich(sales).filter(F.col("Fiscal_Year").isNotNull())
    agg = e.groupBy("ASIN", "Fiscal_Year", "Fiscal_Week", "Fiscal_Month").agg(
        *_money_aggs(), F.max("Product_Title").alias("Product_Title"))
    return agg.select(
        "ASIN", "Product_Title", "Fiscal_Year", "Fiscal_Week", "Fiscal_Month",
        F.col("__rev").cast("double").alias("Ordered_Revenue"), "Ordered_Units",
        F.col("__ns").cast("double").alias("Net_Sales"), F.col("__cogs").cast("double").alias("CCOGS"),
        F.col("__gp").cast("double").alias("Gross_Profit"), _ratio(F.col("__gp"), F.col("__ns"), 100.0).alias("Net_PPM"),
    )


def fiscal_moving_average(weekly: DataFrame, n: int = 4) -> DataFrame:
    w = Window.partitionBy("ASIN").orderBy("Fiscal_Year", "Fiscal_Week", "Fiscal_Month").rowsBetween(-(n - 1), 0)
    return weekly.select(
        "ASIN", "Fiscal_Year", "Fiscal_Week", "Fiscal_Month",
        F.avg("Net_PPM").over(w).alias(f"Net_PPM_{n}w_MA"), F.avg("Ordered_Units").over(w).alias(f"Ordered_Units_{n}w_MA"),
    )


def fiscal_margin_report(sales: DataFrame) -> DataFrame:
    """Weekly net margin with its four-row moving averages (one window pass)."""
    weekly = net_margin_weekly(sales)
    w = Window.partitionBy("ASIN").orderBy("Fiscal_Year", "Fiscal_Week", "Fiscal_Month").rowsBetween(-3, 0)
    return weekly.select("*", F.avg("Net_PPM").over(w).alias("Net_PPM_4w_MA"), F.avg("Ordered_Units").over(w).alias("Ordered_Units_4w_MA"))


def fiscal_calendar(spark, start: str = "2020-01-01", end: str = "2031-12-31") -> DataFrame:
    """The date → fiscal dimension for a date span, generated on executors."""
    d = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("calendar_date"))
    f = fiscal_fields(F.col("calendar_date"), start, end)
    return d.select("calendar_date", *[f[k].alias(k) for k in FISCAL])
