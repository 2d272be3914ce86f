"""Red/amber/green grades, revenue trend labels and the data-quality flag."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    red: float
    amber: float
    higher_is_better: bool = True


# Default grading rules: (red cut-off, amber cut-off, direction) per column.
DEFAULT_RULES = {
    "Net_PPM": Rule(0.05, 0.15),
    "PPM": Rule(0.0, 0.10),
    "Contribution_Margin": Rule(-0.10, 0.05),
    "Revenue_WoW": Rule(-0.20, -0.10),
    "Units_WoW": Rule(-0.20, -0.10),
    "GlanceViews_WoW": Rule(-0.25, -0.10),
    "Fill_Rate_Sourceable": Rule(0.70, 0.90),
    "SoROOS_Pct": Rule(0.20, 0.10, higher_is_better=False),
}

# Revenue trend labels and the change beyond which a trend is not stable.
TREND_UP, TREND_DOWN, TREND_FLAT, TREND_NA = "↑ Improving", "↓ Declining", "→ Stable", "N/A"
TREND_BAND = 0.05

KEY = ["ASIN", "Week_Year", "Week_Number"]


def grade(x, rule: Rule):
    """RED / AMBER / GREEN; a value on a cut-off gets the better grade; null → N/A."""
    if rule.higher_is_better:
        g = F.when(x < rule.red, "RED").when(x < rule.amber, "AMBER").otherwise("GREEN")
    else:
        g = F.when(x > rule.red, "RED").when(x > rule.amber, "AMBER").otherwise("GREEN")
    return F.when(x.isNull(), "N/A").otherwise(g)


def rag_columns(df: DataFrame, rules: dict[str, Rule] = DEFAULT_RULES) -> list:
    """<column>_RAG expressions for every ruled column present (exact names)."""
    return [grade(F.col(c), r).alias(f"{c}_RAG") for c, r in rules.items() if c in df.columns]


def rag_status(facts: DataFrame, rules: dict[str, Rule] = DEFAULT_RULES) -> DataFrame:
    return facts.select(*KEY, *rag_columns(facts, rules))


def trend_label(change):
    return (
        F.when(change.isNull(), TREND_NA)
        .when(change > TREND_BAND, TREND_UP)
        .when(change < -TREND_BAND, TREND_DOWN)
        .otherwise(TREND_FLAT)
    )


def trend_direction(facts: DataFrame) -> DataFrame:
    return facts.select(*KEY, "Revenue_WoW", trend_label(F.col("Revenue_WoW")).alias("Trend"))


DEFAULT_CRITICAL = ("ASIN", "Ordered_Revenue", "Ordered_Units")


def quality_flag_column(critical=DEFAULT_CRITICAL):
    cond = F.lit(False)
    for c in critical:
        cond = cond | F.col(c).isNull()
    return F.when(cond, "ISSUE").otherwise("OK").alias("Data_Quality_Flag")


def quality_flag(facts: DataFrame, critical=DEFAULT_CRITICAL) -> DataFrame:
    return facts.select(*KEY, quality_flag_column(critical))
