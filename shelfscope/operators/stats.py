"""Per-week summaries, distributions, outliers, anomalies, peers and deciles.

Per-week figures are computed with a grouped aggregation and joined back to
the fact rows; a window partitioned only by week would put a whole week in
one task.  Figures of whole weeks are few, as the calendar bounds them, so they
go to every task and the facts stay where they are.  Sums of money go through
decimals so they do not depend on the order in which partitions are combined.

Where an operator takes ``keep``, its rows carry those columns along, so that
operators can follow each other without a join of the facts with themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.calendar import iso_monday
from shelfscope.operators.grading import KEY, trend_label
from shelfscope.operators.quantiles import exact_quantiles

KEY_METRICS = ["Ordered_Revenue", "Ordered_Units", "Glance_Views", "Net_PPM", "Average_Selling_Price"]
PEER_METRICS = ["Ordered_Revenue", "Ordered_Units", "Net_PPM", "Glance_Views"]
WEEK = ["Week_Year", "Week_Number"]
PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95]


def exact_sum(c):
    """Order-independent sum of doubles (via a wide decimal)."""
    return F.sum(c.cast("decimal(38,12)")).cast("double")


def exact_avg(c):
    return F.avg(c.cast("decimal(38,12)")).cast("double")


def melt(df: DataFrame, group: list[str], metrics: list[str] = KEY_METRICS, extra: list[str] = ()) -> DataFrame:
    """group columns + metric name + value, one row per input row and metric."""
    return df.select(*group, *extra, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])))


def summary_stats(facts: DataFrame, group: list[str] = WEEK) -> DataFrame:
    """rows, distinct products, count, mean, median, min, max, sum per group and metric."""
    long = melt(facts, group, extra=["ASIN"])
    medians = exact_quantiles(long, [*group, "metric"], [0.5])
    figures = long.groupBy(*group, "metric").agg(
        F.count("*").alias("rows"), F.count_distinct("ASIN").alias("distinct_asins"),
        F.count("value").alias("count"), exact_avg(F.col("value")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"), exact_sum(F.col("value")).alias("sum"),
    )
    return figures.join(medians, [*group, "metric"], "left").select(
        *group, "metric", "rows", "distinct_asins", "count", "mean", F.col("q")[0].alias("median"), "min", "max", "sum")


def rag_distribution(rag: DataFrame) -> DataFrame:
    """Counts of RED, AMBER, GREEN and N/A per week and graded column."""
    cols = [c for c in rag.columns if c.endswith("_RAG")]
    long = rag.select(*WEEK, F.inline(F.array(*[F.struct(F.lit(c).alias("rag_column"), F.col(c).alias("g")) for c in cols])))
    out = long.groupBy(*WEEK, "rag_column").agg(
        F.count_if(F.col("g") == "RED").alias("red"), F.count_if(F.col("g") == "AMBER").alias("amber"),
        F.count_if(F.col("g") == "GREEN").alias("green"), F.count_if(F.col("g") == "N/A").alias("not_available"),
    )
    return out.withColumn("graded_total", F.col("red") + F.col("amber") + F.col("green"))


def distribution_stats(facts: DataFrame, group: list[str] = WEEK) -> DataFrame:
    """Exact interpolated percentiles, mean, sample std, cv, min, max."""
    long = melt(facts, group).filter(F.col("value").isNotNull())
    agg = long.groupBy(*group, "metric").agg(
        exact_avg(F.col("value")).alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    agg = agg.join(exact_quantiles(long, [*group, "metric"], PERCENTILES), [*group, "metric"])
    return agg.select(
        *group, "metric", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(PERCENTILES)],
        "mean", "std", F.when((F.col("mean") != 0), F.col("std") / F.col("mean")).alias("cv"), "min", "max",
    )


def approx_distribution_stats(panel: DataFrame, accuracy: int = 10000, group: list[str] = WEEK) -> DataFrame:
    """Distribution with approximate percentiles (bounded-memory sketch, rank
    error about 1/accuracy of n) for weeks too large for exact percentiles;
    n, mean, std, min and max stay exact."""
    long = melt(panel, group).filter(F.col("value").isNotNull())
    agg = long.groupBy(*group, "metric").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [p for p in PERCENTILES], accuracy).alias("p"),
        exact_avg(F.col("value")).alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    return agg.select(
        *group, "metric", "n", *[F.col("p")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(PERCENTILES)],
        "mean", "std", "min", "max",
    )


def iqr_outliers(facts: DataFrame, group: list[str] = WEEK) -> DataFrame:
    """Values strictly outside Q1 − 1.5·IQR and Q3 + 1.5·IQR, per group and metric."""
    long = melt(facts, group).filter(F.col("value").isNotNull())
    q = exact_quantiles(long, [*group, "metric"], [0.25, 0.75])
    q = q.select(*group, "metric", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    q = q.withColumn("lower", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "upper", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    j = long.join(q, [*group, "metric"])
    out = j.groupBy(*group, "metric", "q1", "q3", "lower", "upper").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers"),
        F.count("*").alias("n"),
    )
    return out.select(*group, "metric", "q1", "q3", "lower", "upper", "outliers",
                      (100.0 * F.col("outliers") / F.col("n")).alias("outlier_pct"))


def zscore_anomalies(facts: DataFrame, z: float = 3.0, metrics: list[str] = KEY_METRICS, group: list[str] = WEEK, keep: list[str] = ()) -> DataFrame:
    """<metric>_Anomaly: |x − mean|/std > z over the group's non-null values;
    false for nulls, zero or null std, or fewer than three values."""
    s = facts.groupBy(*group).agg(*[
        e for m in metrics for e in (
            F.avg(m).alias(f"__m_{m}"), F.stddev_samp(m).alias(f"__s_{m}"), F.count(m).alias(f"__n_{m}"))
    ])
    j = facts.join(F.broadcast(s) if group == WEEK else s, group, "left")
    flags = []
    for m in metrics:
        mean, sd, n = F.col(f"__m_{m}"), F.col(f"__s_{m}"), F.col(f"__n_{m}")
        ok = F.col(m).isNotNull() & sd.isNotNull() & (sd != 0) & (n >= 3)
        flags.append(F.coalesce(F.when(ok, F.abs(F.col(m) - mean) / sd > z), F.lit(False)).alias(f"{m}_Anomaly"))
    return j.select(*dict.fromkeys([*KEY, *group, *keep]), *flags)


def quality_issues(rows: DataFrame) -> DataFrame:
    """Per week: null and negative counts of key columns and surplus duplicate
    products, as (issue, column, count, pct) rows with count above zero."""
    agg = rows.groupBy(*WEEK).agg(
        F.count("*").alias("n"), F.count_distinct("ASIN").alias("d"),
        F.count_if(F.col("Ordered_Revenue").isNull()).alias("null_Ordered_Revenue"),
        F.count_if(F.col("Ordered_Units").isNull()).alias("null_Ordered_Units"),
        F.count_if(F.col("Ordered_Revenue") < 0).alias("negative_Ordered_Revenue"),
        F.count_if(F.col("Ordered_Units") < 0).alias("negative_Ordered_Units"),
        F.count_if(F.col("Glance_Views") < 0).alias("negative_Glance_Views"),
    )
    items = [("null", "Ordered_Revenue"), ("null", "Ordered_Units"), ("negative", "Ordered_Revenue"),
             ("negative", "Ordered_Units"), ("negative", "Glance_Views")]
    long = agg.select(*WEEK, "n", F.inline(F.array(
        *[F.struct(F.lit(i).alias("issue"), F.lit(c).alias("column"), F.col(f"{i}_{c}").alias("count")) for i, c in items],
        F.struct(F.lit("duplicate").alias("issue"), F.lit("ASIN").alias("column"), (F.col("n") - F.col("d")).alias("count")),
    )))
    return long.filter(F.col("count") > 0).select(*WEEK, "issue", "column", "count", (100.0 * F.col("count") / F.col("n")).alias("pct"))


def peer_comparison(facts: DataFrame, metrics: list[str] = PEER_METRICS, keep: list[str] = ()) -> DataFrame:
    """100·(x − mean)/|mean| against the week's portfolio and the vendor's mean."""
    port = facts.groupBy(*WEEK).agg(*[exact_avg(F.col(m)).alias(f"__p_{m}") for m in metrics])
    vend = facts.groupBy(*WEEK, "Vendor_Code").agg(*[exact_avg(F.col(m)).alias(f"__v_{m}") for m in metrics])
    j = facts.join(F.broadcast(port), WEEK, "left").join(vend, [*WEEK, "Vendor_Code"], "left")

    def rel(x, mean):
        return F.when(mean != 0, 100.0 * (x - mean) / F.abs(mean))

    cols = []
    for m in metrics:
        cols += [rel(F.col(m), F.col(f"__p_{m}")).alias(f"{m}_vs_Portfolio"), rel(F.col(m), F.col(f"__v_{m}")).alias(f"{m}_vs_Vendor")]
    return j.select(*dict.fromkeys([*KEY, *keep]), *cols)


def decile_performers(facts: DataFrame, metrics: list[str] = PEER_METRICS, keep: list[str] = ()) -> DataFrame:
    """Top decile when x ≥ p90 and bottom when x ≤ p10 of the week's values."""
    q = exact_quantiles(melt(facts, WEEK, metrics), [*WEEK, "metric"], [0.1, 0.9])
    q = q.groupBy(*WEEK).agg(*[F.max(F.when(F.col("metric") == m, F.col("q"))).alias(f"__q_{m}") for m in metrics])
    j = facts.join(F.broadcast(q), WEEK, "left")
    cols = []
    for m in metrics:
        x, qq = F.col(m), F.col(f"__q_{m}")
        cols += [F.coalesce(x >= qq[1], F.lit(False)).alias(f"{m}_Top_Decile"),
                 F.coalesce(x <= qq[0], F.lit(False)).alias(f"{m}_Bottom_Decile")]
    return j.select(*dict.fromkeys([*KEY, *keep]), *cols)


def vendor_scorecard(facts: DataFrame) -> DataFrame:
    """Per week with two or more vendors and per non-blank vendor: products,
    revenue, units, mean net margin and the commonest trend (ties: smallest)."""
    f = facts.filter(F.col("Vendor_Code").isNotNull() & (F.col("Vendor_Code") != "")).withColumn(
        "Trend", trend_label(F.col("Revenue_WoW"))
    )
    weeks = f.groupBy(*WEEK).agg(F.count_distinct("Vendor_Code").alias("nv")).filter(F.col("nv") >= 2).drop("nv")
    f = f.join(weeks, WEEK, "left_semi")
    main = f.groupBy(*WEEK, "Vendor_Code").agg(
        F.count_distinct("ASIN").alias("asins"), exact_sum(F.col("Ordered_Revenue")).alias("revenue"),
        exact_sum(F.col("Ordered_Units")).alias("units"), exact_avg(F.col("Net_PPM")).alias("avg_net_ppm"),
    )
    trends = f.groupBy(*WEEK, "Vendor_Code", "Trend").agg(F.count("*").alias("c")).groupBy(*WEEK, "Vendor_Code").agg(
        F.min_by("Trend", F.struct(-F.col("c"), F.col("Trend"))).alias("top_trend")
    )
    return main.join(trends, [*WEEK, "Vendor_Code"], "left")


def scoped(facts: DataFrame) -> DataFrame:
    """Every row under scope ALL and, with a vendor code, under that code."""
    scopes = F.when(F.col("Vendor_Code") != "", F.array(F.lit("ALL"), F.col("Vendor_Code"))).otherwise(F.array(F.lit("ALL")))
    return facts.select(F.explode(scopes).alias("scope"), "*")


def segment_reports(facts: DataFrame) -> DataFrame:
    """The rows of each report: a week's facts for the portfolio or a vendor."""
    return scoped(facts).select("scope", "ASIN", *WEEK, "Vendor_Code")


def headline_metrics(facts: DataFrame) -> DataFrame:
    """Per report (week, scope) and key metric: sum when it exceeds 100, else mean."""
    scopes = F.when(F.col("Vendor_Code") != "", F.array(F.lit("ALL"), F.col("Vendor_Code"))).otherwise(F.array(F.lit("ALL")))
    rows = facts.select(F.explode(scopes).alias("scope"), *WEEK, *KEY_METRICS)
    long = melt(rows, [*WEEK, "scope"]).filter(F.col("value").isNotNull())
    agg = long.groupBy(*WEEK, "scope", "metric").agg(
        exact_sum(F.col("value")).alias("s"), exact_avg(F.col("value")).alias("a"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    return agg.select(
        *WEEK, "scope", "metric",
        F.when(F.col("s") > 100, F.col("s")).otherwise(F.col("a")).alias("headline"),
        F.when(F.col("s") > 100, "sum").otherwise("mean").alias("headline_kind"), "min", "max",
    )


def product_weeks(facts: DataFrame, archive: DataFrame, metrics: list[str]) -> DataFrame:
    """Every recorded value of ``metrics``: ASIN, Week_Year, Week_Number, monday,
    metric, value and Vendor_Code.

    A product's value is that of the facts, else the archive's newest
    (``history_current``); the vendor is that of the row which supplies it.
    Weeks that their year lacks are left out."""
    new = melt(facts, ["ASIN", *WEEK, "Vendor_Code"], metrics).withColumn("newer", F.lit(1))
    old = archive.filter(F.col("metric_name").isin(*metrics)).select(
        F.col("asin").alias("ASIN"), F.col("year").alias("Week_Year"), F.col("week_number").alias("Week_Number"), F.col("vendor_code").alias("Vendor_Code"),
        F.col("metric_name").alias("metric"), F.col("metric_value").alias("value"), F.lit(0).alias("newer"))
    both = new.unionByName(old).filter(F.col("value").isNotNull())
    best = both.groupBy("ASIN", *WEEK, "metric").agg(F.max(F.struct("newer", "value", "Vendor_Code")).alias("b"))
    weeks = best.withColumn("monday", iso_monday(F.col("Week_Year"), F.col("Week_Number"))).filter(F.col("monday").isNotNull())
    return weeks.select("ASIN", *WEEK, "monday", "metric", "b.value", F.coalesce(F.trim("b.Vendor_Code"), F.lit("")).alias("Vendor_Code"))


def vendor_trend(facts: DataFrame, archive: DataFrame, means: tuple[str, ...] = ("Net_PPM", "Average_Selling_Price")) -> DataFrame:
    """Each vendor's and the portfolio's key metrics over all weeks of
    ``product_weeks``.

    Metrics in ``means`` are averaged, others summed, over products and over
    weeks alike. ``change`` compares with the scope's week recorded before."""
    mean = F.col("metric").isin(*means)
    weekly = scoped(product_weeks(facts, archive, KEY_METRICS)).groupBy("scope", *WEEK, "monday", "metric").agg(
        F.count("*").alias("products"), exact_sum(F.col("value")).alias("total"), exact_avg(F.col("value")).alias("mean"))
    weekly = weekly.withColumn("value", F.when(mean, F.col("mean")).otherwise(F.col("total")))
    weeks = Window.partitionBy("scope", "metric").orderBy("monday")  # a row per week

    def over(window: Window) -> Column:
        return F.when(mean, F.avg("value").over(window)).otherwise(F.sum("value").over(window))

    before = F.lag("value").over(weeks)
    year = Window.partitionBy("scope", "metric", F.year("monday")).orderBy("monday").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select(
        "scope", *WEEK, "metric", "products", "value", F.when(before != 0, (F.col("value") - before) / F.abs(before)).alias("change"),
        over(weeks.rowsBetween(-3, 0)).alias("last_4_weeks"), over(weeks.rowsBetween(-11, 0)).alias("last_12_weeks"), over(year).alias("year_to_date"))
