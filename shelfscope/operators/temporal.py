"""Calendar fields and per-product time-series measures over the weekly panel.

All frames count rows, not calendar time, so a missing week is skipped, not
treated as zero.  Every window is partitioned by ASIN first: one shuffle by
ASIN serves all of them (finer partitions such as ASIN × month are satisfied
by the same hash partitioning), and each product's weeks are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.calendar import iso_monday
from shelfscope.operators.facts import WOW_METRICS, change
from shelfscope.operators.stats import KEY_METRICS

RATE_TOKENS = ("ppm", "pct", "rate", "margin", "conversion", "soroos")
PANEL_KEY = ["ASIN", "Week_Year", "Week_Number"]


def is_rate(metric: str) -> bool:
    """A metric is averaged (not summed) when its name says it is a rate."""
    return any(t in metric.lower() for t in RATE_TOKENS)


def calendar_columns(year, week) -> dict:
    monday = iso_monday(year, week)
    return {
        "Week_Start_Date": monday,
        "Period_Year": F.year(monday), "Period_Month": F.month(monday),
        "Period_Quarter": F.quarter(monday), "Period_Week": F.weekofyear(monday),
    }


def week_calendar(history: DataFrame) -> DataFrame:
    pairs = history.select(F.col("year").alias("Week_Year"), F.col("week_number").alias("Week_Number")).distinct()
    cols = calendar_columns(F.col("Week_Year"), F.col("Week_Number"))
    return pairs.select("Week_Year", "Week_Number", *[c.alias(n) for n, c in cols.items()])


def _by_asin(panel: DataFrame) -> Window:
    return Window.partitionBy("ASIN").orderBy("Week_Year", "Week_Number")


def wow_columns(w: Window) -> list:
    out = []
    for prefix, m in WOW_METRICS:
        out.append(change(F.col(m), F.lag(m).over(w)).alias(f"{prefix}_WoW"))
    return out


def period_over_period(panel: DataFrame) -> DataFrame:
    return panel.select(*PANEL_KEY, *wow_columns(_by_asin(panel)))


def rolling_columns(w: Window, metrics=KEY_METRICS, windows=(4, 12)) -> list:
    out = []
    for m in metrics:
        for n in windows:
            frame = w.rowsBetween(-(n - 1), 0)
            agg = F.avg(m) if is_rate(m) else F.sum(m)
            out.append(agg.over(frame).alias(f"{m}_L{n}W"))
    return out


def rolling_windows(panel: DataFrame) -> DataFrame:
    return panel.select(*PANEL_KEY, *rolling_columns(_by_asin(panel)))


def to_date_columns(metrics=KEY_METRICS) -> list:
    out = []
    grains = {"MTD": ["Period_Year", "Period_Month"], "QTD": ["Period_Year", "Period_Quarter"], "YTD": ["Period_Year"]}
    for m in metrics:
        for suffix, keys in grains.items():
            w = Window.partitionBy("ASIN", *keys).orderBy("Week_Start_Date").rowsBetween(Window.unboundedPreceding, 0)
            if is_rate(m):
                e = F.avg(m).over(w)
            else:
                e = F.when(F.col(m).isNotNull(), F.sum(m).over(w))
            out.append(e.alias(f"{m}_{suffix}"))
    return out


def with_calendar(panel: DataFrame) -> DataFrame:
    cols = calendar_columns(F.col("Week_Year"), F.col("Week_Number"))
    p = panel.drop(*[c for c in cols if c in panel.columns])
    return p.select("*", *[c.alias(n) for n, c in cols.items()]).filter(F.col("Week_Start_Date").isNotNull())


def to_date_metrics(panel: DataFrame) -> DataFrame:
    p = with_calendar(panel).repartition("ASIN")
    return p.select(*PANEL_KEY, *to_date_columns())


def temporal_metrics(panel: DataFrame) -> DataFrame:
    """Calendar fields, WoW, rolling and to-date columns in one job."""
    p = with_calendar(panel).repartition("ASIN")
    w = _by_asin(p)
    p = p.select("*", *wow_columns(w), *rolling_columns(w), *to_date_columns())
    cols = ["ASIN", "Week_Year", "Week_Number", "Week_Start_Date", "Period_Year", "Period_Month", "Period_Quarter"]
    for prefix, m in WOW_METRICS:
        cols += [f"{prefix}_WoW", f"{m}_L4W", f"{m}_L12W", f"{m}_MTD", f"{m}_QTD", f"{m}_YTD"]
    return p.select(*cols)


def calendar_changes(panel: DataFrame) -> DataFrame:
    """Month, quarter and year totals per ASIN (means for rates) and their
    change against the immediately preceding calendar period."""
    p = with_calendar(panel)
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), F.col("Period_Month").alias("idx")),
        F.struct(F.lit("quarter").alias("grain"), F.col("Period_Quarter").alias("idx")),
        F.struct(F.lit("year").alias("grain"), F.lit(0).alias("idx")),
    )
    g = p.select("ASIN", "Period_Year", *KEY_METRICS, F.inline(grains))
    agg = g.groupBy("ASIN", "grain", "Period_Year", F.col("idx").alias("Period_Index")).agg(
        *[(F.avg(m) if is_rate(m) else F.sum(m)).alias(m) for m in KEY_METRICS]
    )
    # ordinal of the period so "immediately preceding" is ordinal − 1
    per_year = F.when(F.col("grain") == "month", 12).when(F.col("grain") == "quarter", 4).otherwise(1)
    agg = agg.withColumn("__ord", F.col("Period_Year") * per_year + F.col("Period_Index"))
    w = Window.partitionBy("ASIN", "grain").orderBy("__ord")
    prev = F.lag(F.struct("__ord", *KEY_METRICS)).over(w)
    agg = agg.withColumn("__p", prev).withColumn("__p", F.when(F.col("__p.__ord") == F.col("__ord") - 1, F.col("__p")))
    out = agg.select(
        "ASIN", "grain", "Period_Year", "Period_Index", *KEY_METRICS,
        *[change(F.col(m), F.col("__p." + m)).alias(f"{prefix}_Change") for prefix, m in WOW_METRICS],
    )
    return out
