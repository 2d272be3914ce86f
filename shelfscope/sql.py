"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state,
over views named after the drop-zone tables.  Used by the tests to check the
Spark jobs against an independent formulation."""

from __future__ import annotations

# Vendor map reduced to one row per trimmed, non-blank code (smallest name).
VENDOR_DIMENSION = """
SELECT trim(vendor_code) AS vendor_code, min(trim(vendor_name)) AS vendor_name
FROM vendor_map
WHERE trim(vendor_code) <> ''
GROUP BY 1
"""

# Newest archive run per (asin, year, week, metric) with the number of runs.
HISTORY_CURRENT = """
SELECT asin, vendor_code, year, week_number, metric_name, metric_value, processed_timestamp, source_file, runs
FROM (
  SELECT *,
         count(*) OVER (PARTITION BY asin, year, week_number, metric_name) AS runs,
         row_number() OVER (PARTITION BY asin, year, week_number, metric_name
                            ORDER BY processed_timestamp DESC, source_file DESC, metric_value DESC, vendor_code DESC) AS rn
  FROM review_history
  WHERE asin IS NOT NULL AND trim(asin) NOT IN ('', 'nan')
) WHERE rn = 1
"""

# Monday of ISO week (y, w), null when the week does not exist in that year.
_ISO_MONDAY = """
CASE WHEN w BETWEEN 1 AND 53
      AND weekofyear(make_date(y, 1, 4) - (isodow(make_date(y, 1, 4)) - 1)::INT + 7 * (w - 1)) = w
      AND isoyear(make_date(y, 1, 4) - (isodow(make_date(y, 1, 4)) - 1)::INT + 7 * (w - 1)) = y
     THEN make_date(y, 1, 4) - (isodow(make_date(y, 1, 4)) - 1)::INT + 7 * (w - 1) END
"""

# Calendar fields of each archived ISO week.
WEEK_CALENDAR = f"""
WITH p AS (SELECT DISTINCT year AS y, week_number AS w FROM review_history),
d AS (SELECT y, w, {_ISO_MONDAY} AS monday FROM p)
SELECT y AS Week_Year, w AS Week_Number, monday AS Week_Start_Date,
       year(monday)::INT AS Period_Year, month(monday)::INT AS Period_Month,
       quarter(monday)::INT AS Period_Quarter, weekofyear(monday)::INT AS Period_Week
FROM d
"""

# Current archive pivoted to one row per product and week.
HISTORY_PANEL = f"""
WITH cur AS ({HISTORY_CURRENT}),
g AS (
  SELECT asin, year AS y, week_number AS w,
         arg_max(vendor_code, (processed_timestamp, vendor_code)) AS Vendor_Code,
         max(CASE WHEN metric_name = 'Ordered_Revenue' THEN metric_value END) AS Ordered_Revenue,
         max(CASE WHEN metric_name = 'Ordered_Units' THEN metric_value END) AS Ordered_Units,
         max(CASE WHEN metric_name = 'Glance_Views' THEN metric_value END) AS Glance_Views,
         max(CASE WHEN metric_name = 'Net_PPM' THEN metric_value END) AS Net_PPM,
         max(CASE WHEN metric_name = 'Average_Selling_Price' THEN metric_value END) AS Average_Selling_Price,
         max(CASE WHEN metric_name = 'Fill_Rate_Sourceable' THEN metric_value END) AS Fill_Rate_Sourceable,
         max(CASE WHEN metric_name = 'SoROOS_Pct' THEN metric_value END) AS SoROOS_Pct,
         max(CASE WHEN metric_name = 'Contribution_Margin' THEN metric_value END) AS Contribution_Margin,
         max(CASE WHEN metric_name = 'PPM' THEN metric_value END) AS PPM
  FROM cur GROUP BY 1, 2, 3
)
SELECT asin AS ASIN, Vendor_Code, y AS Week_Year, w AS Week_Number, {_ISO_MONDAY} AS Week_Start_Date,
       Ordered_Revenue, Ordered_Units, Glance_Views, Net_PPM, Average_Selling_Price,
       Fill_Rate_Sourceable, SoROOS_Pct, Contribution_Margin, PPM
FROM g
"""

_SUFFIX = "CASE WHEN strpos(file_name, '.') > 0 THEN '.' || lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END"

# Drop-zone files kept by the manifest.
FILE_MANIFEST = f"""
SELECT file_id, path, file_name, size_bytes, modified, {_SUFFIX} AS suffix,
       regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
FROM drop_files
WHERE NOT starts_with(lower(file_name), '.')
  AND lower(file_name) NOT IN ('thumbs.db', 'desktop.ini')
  AND {_SUFFIX} IN ('.csv', '.xlsx', '.xls', '.xlsm', '.json')
"""

# Codes from file names united with the vendor map.
BUILD_VENDOR_MAP = f"""
WITH named AS (
  SELECT DISTINCT regexp_extract(file_name, '^([A-Z0-9]{{5}})-', 1) AS vendor_code FROM drop_files
  WHERE regexp_matches(file_name, '^[A-Z0-9]{{5}}-')
), vd AS ({VENDOR_DIMENSION})
SELECT coalesce(n.vendor_code, vd.vendor_code) AS vendor_code,
       coalesce(vd.vendor_name, n.vendor_code, vd.vendor_code) AS vendor_name,
       CASE WHEN n.vendor_code IS NOT NULL AND vd.vendor_code IS NOT NULL THEN 'both'
            WHEN vd.vendor_code IS NOT NULL THEN 'map' ELSE 'filename' END AS origin
FROM named n FULL OUTER JOIN vd ON n.vendor_code = vd.vendor_code
"""

# Previous ISO week's current value per archive key (week 1 looks back into the prior ISO year).
HISTORY_PREVIOUS = f"""
WITH cur AS ({HISTORY_CURRENT}),
m AS (SELECT *, y, w FROM (SELECT *, year AS y, week_number AS w FROM cur)),
d AS (SELECT asin, year, week_number, metric_name, metric_value, runs, {_ISO_MONDAY} AS monday FROM m)
SELECT c.asin, c.year, c.week_number, c.metric_name, p.metric_value AS previous_value, p.runs AS previous_runs
FROM d c JOIN d p ON p.asin = c.asin AND p.metric_name = c.metric_name AND p.monday = c.monday - 7
"""

# Change against each product's previous panel row, for the five key metrics.
PERIOD_OVER_PERIOD = f"""
WITH p AS ({HISTORY_PANEL})
SELECT ASIN, Week_Year, Week_Number,
  {", ".join(
    f"CASE WHEN lag({m}) OVER w <> 0 THEN ({m} - lag({m}) OVER w) / abs(lag({m}) OVER w) END AS {prefix}_WoW"
    for prefix, m in [("Revenue", "Ordered_Revenue"), ("Units", "Ordered_Units"), ("GlanceViews", "Glance_Views"),
                      ("NetPPM", "Net_PPM"), ("ASP", "Average_Selling_Price")])}
FROM p
WINDOW w AS (PARTITION BY ASIN ORDER BY Week_Year, Week_Number)
"""

# Last-4 and last-12 rows per product: mean for the rate (Net_PPM), sum otherwise.
ROLLING_WINDOWS = f"""
WITH p AS ({HISTORY_PANEL})
SELECT ASIN, Week_Year, Week_Number,
  {", ".join(
    f"{'avg' if m == 'Net_PPM' else 'sum'}({m}) OVER (PARTITION BY ASIN ORDER BY Week_Year, Week_Number "
    f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {m}_L{n}W"
    for m in ["Ordered_Revenue", "Ordered_Units", "Glance_Views", "Net_PPM", "Average_Selling_Price"] for n in (4, 12))}
FROM p
"""

def _to_date_column(m: str, suffix: str, keys: str) -> str:
    frame = f"OVER (PARTITION BY ASIN, {keys} ORDER BY Week_Start_Date ROWS UNBOUNDED PRECEDING)"
    if m == "Net_PPM":
        return f"avg({m}) {frame} AS {m}_{suffix}"
    return f"CASE WHEN {m} IS NOT NULL THEN sum({m}) {frame} END AS {m}_{suffix}"


# Month-, quarter- and year-to-date figures of the Monday's calendar periods.
TO_DATE_METRICS = f"""
WITH p AS (
  SELECT *, year(Week_Start_Date) AS Period_Year, month(Week_Start_Date) AS Period_Month,
         quarter(Week_Start_Date) AS Period_Quarter
  FROM ({HISTORY_PANEL}) WHERE Week_Start_Date IS NOT NULL
)
SELECT ASIN, Week_Year, Week_Number,
  {", ".join(_to_date_column(m, s, k)
             for m in ["Ordered_Revenue", "Ordered_Units", "Glance_Views", "Net_PPM", "Average_Selling_Price"]
             for s, k in [("MTD", "Period_Year, Period_Month"), ("QTD", "Period_Year, Period_Quarter"), ("YTD", "Period_Year")])}
FROM p
"""

_KEY5 = [("Revenue", "Ordered_Revenue"), ("Units", "Ordered_Units"), ("GlanceViews", "Glance_Views"),
         ("NetPPM", "Net_PPM"), ("ASP", "Average_Selling_Price")]

# Month, quarter and year totals per product (mean for Net_PPM) and the change
# against the immediately preceding calendar period.
CALENDAR_CHANGES = f"""
WITH p AS (
  SELECT *, year(Week_Start_Date) AS Period_Year, month(Week_Start_Date) AS Period_Month,
         quarter(Week_Start_Date) AS Period_Quarter
  FROM ({HISTORY_PANEL}) WHERE Week_Start_Date IS NOT NULL
),
g AS (
  SELECT ASIN, 'month' AS grain, Period_Year, Period_Month AS Period_Index, * EXCLUDE (ASIN, Period_Year) FROM p
  UNION ALL SELECT ASIN, 'quarter', Period_Year, Period_Quarter, * EXCLUDE (ASIN, Period_Year) FROM p
  UNION ALL SELECT ASIN, 'year', Period_Year, 0, * EXCLUDE (ASIN, Period_Year) FROM p
),
a AS (
  SELECT ASIN, grain, Period_Year, Period_Index,
         {", ".join(("avg" if m == "Net_PPM" else "sum") + f"({m}) AS {m}" for _, m in _KEY5)},
         Period_Year * CASE grain WHEN 'month' THEN 12 WHEN 'quarter' THEN 4 ELSE 1 END + Period_Index AS ord
  FROM g GROUP BY ASIN, grain, Period_Year, Period_Index
)
SELECT c.ASIN, c.grain, c.Period_Year, c.Period_Index, {", ".join("c." + m for _, m in _KEY5)},
  {", ".join(f"CASE WHEN q.{m} <> 0 THEN (c.{m} - q.{m}) / abs(q.{m}) END AS {prefix}_Change" for prefix, m in _KEY5)}
FROM a c LEFT JOIN a q ON q.ASIN = c.ASIN AND q.grain = c.grain AND q.ord = c.ord - 1
"""

# Newest weekly-performance export per vendor code (modified, then name, then id).
LATEST_FILE = f"""
WITH m AS ({FILE_MANIFEST}),
w AS (
  SELECT *, regexp_extract(file_name, '^([A-Z0-9]{{5}})-', 1) AS vendor_code FROM m
  WHERE ends_with(folder, 'weekly/performance') AND regexp_matches(file_name, '^[A-Z0-9]{{5}}-')
)
SELECT vendor_code, arg_max(file_id, (modified, file_name, file_id)) AS file_id,
       arg_max(file_name, (modified, file_name, file_id)) AS file_name,
       arg_max(modified, (modified, file_name, file_id)) AS modified
FROM w GROUP BY vendor_code
"""

# Distinct listed ASINs across watch-list files: first file and number of lines.
SELECTION_UNION = f"""
WITH m AS ({FILE_MANIFEST}),
s AS (SELECT file_id, file_name FROM m WHERE suffix = '.csv' AND ends_with(folder, 'selection')),
l AS (
  SELECT l.file_id, l.line_no, regexp_replace(regexp_replace(l.text, '^\ufeff', ''), '\r$', '') AS text
  FROM drop_lines l JOIN s USING (file_id)
),
h AS (
  SELECT file_id, list_position(list_transform(string_split(text, ','),
           lambda x: lower(trim(x)) = 'asin' OR starts_with(lower(trim(x)), 'matched_asin')), true) AS pos
  FROM l WHERE line_no = 1
),
v AS (
  SELECT s.file_name, upper(trim(string_split(l.text, ',')[h.pos])) AS ASIN
  FROM l JOIN h USING (file_id) JOIN s USING (file_id)
  WHERE l.line_no > 1 AND l.text <> '' AND h.pos IS NOT NULL AND h.pos > 0
)
SELECT ASIN, min(file_name) AS source_file, count(*) AS listed FROM v WHERE ASIN IS NOT NULL AND ASIN <> '' GROUP BY ASIN
"""

# Watch lists per vendor code: files whose name contains the vendor's name.
VENDOR_SELECTIONS = SELECTION_UNION.replace(
    "SELECT ASIN, min(file_name) AS source_file, count(*) AS listed FROM v WHERE ASIN IS NOT NULL AND ASIN <> '' GROUP BY ASIN",
    f"""SELECT d.vendor_code, min(d.vendor_name) AS vendor_name, v.ASIN, min(v.file_name) AS source_file
FROM v JOIN ({VENDOR_DIMENSION}) d
  ON d.vendor_name IS NOT NULL AND d.vendor_name <> '' AND strpos(lower(v.file_name), lower(d.vendor_name)) > 0
WHERE v.ASIN IS NOT NULL AND v.ASIN <> ''
GROUP BY d.vendor_code, v.ASIN""",
)

ORACLES = {
    "vendor_selections": VENDOR_SELECTIONS,
    "latest_file": LATEST_FILE,
    "selection_union": SELECTION_UNION,
    "calendar_changes": CALENDAR_CHANGES,
    "to_date_metrics": TO_DATE_METRICS,
    "rolling_windows": ROLLING_WINDOWS,
    "history_previous": HISTORY_PREVIOUS,
    "period_over_period": PERIOD_OVER_PERIOD,
    "vendor_dimension": VENDOR_DIMENSION,
    "history_current": HISTORY_CURRENT,
    "week_calendar": WEEK_CALENDAR,
    "history_panel": HISTORY_PANEL,
    "file_manifest": FILE_MANIFEST,
    "build_vendor_map": BUILD_VENDOR_MAP,
}
