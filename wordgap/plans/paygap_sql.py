"""DuckDB SQL stating what the pay-gap queries return.

Views: ``gap_reports`` and ``sic_sections``.  Each constant is checked
against the Spark job of the same name by the tests.
"""

from __future__ import annotations

from wordgap.plans.duckdb_text import WS_LITERAL

_INT = "'^[+-]?[0-9]+$'"


def _extremes(how: str, nonzero: bool) -> str:
    parts = []
    for metric, col in (("mean", "diff_mean_hourly_percent"), ("median", "diff_median_hourly_percent")):
        cond = f"{col} IS NOT NULL" + (f" AND {col} <> 0" if nonzero else "")
        parts.append(
            f"SELECT '{metric}' AS metric, employer_id, employer_name, {col} AS gap FROM gap_reports "
            f"WHERE {cond} AND abs({col}) = (SELECT {how}(abs({col})) FROM gap_reports WHERE {cond})")
    return "\nUNION ALL\n".join(parts)


LARGEST_GAP_EMPLOYERS_SQL = _extremes("max", False)
SMALLEST_GAP_EMPLOYERS_SQL = _extremes("min", False)
SMALLEST_NONZERO_GAP_EMPLOYERS_SQL = _extremes("min", True)

OVERALL_MEAN_GAP_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE sum(abs(diff_mean_hourly_percent)) / count(*) END AS overall_average
FROM gap_reports
"""

NEGATIVE_GAP_SHARE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count_if(diff_mean_hourly_percent < 0) / count(*) END AS percentage
FROM gap_reports
"""


def _summary(metric: str, col: str) -> str:
    return f"""
SELECT '{metric}' AS metric, count(*)::BIGINT AS n_rows, count_if({col} IS NULL)::BIGINT AS n_null,
       max(abs({col})) AS max_abs, min(abs({col})) AS min_abs,
       min(CASE WHEN {col} <> 0 THEN abs({col}) END) AS min_nonzero_abs,
       sum(abs({col})) AS abs_total,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(abs({col})) / count(*) END AS overall_average,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if({col} < 0) / count(*) END
         AS negative_percentage
FROM gap_reports"""


PAY_GAP_SUMMARY_SQL = (_summary("mean", "diff_mean_hourly_percent") + "\nUNION ALL"
                       + _summary("median", "diff_median_hourly_percent"))

BONUS_GAP_SUMMARY_SQL = (_summary("mean_bonus", "diff_mean_bonus_percent") + "\nUNION ALL"
                         + _summary("median_bonus", "diff_median_bonus_percent"))

_CODED = f"""
coded AS (
  SELECT *,
    trim(split_part(sic_codes, ',', 1), {WS_LITERAL}) AS _first,
    trim(left(sic_codes, length(split_part(sic_codes, ',', 1)) % 4 + 1), {WS_LITERAL}) AS _div_text
  FROM {{source}}),
checked AS (
  SELECT *,
    CASE WHEN sic_codes IS NULL THEN 'no_codes'
         WHEN NOT regexp_matches(_first, {_INT}) THEN 'bad_code'
         WHEN regexp_matches(_first, '^[+]?0*1$') THEN 'dormant'
         WHEN NOT regexp_matches(_div_text, {_INT}) THEN 'bad_division'
    END AS _problem,
    CASE WHEN regexp_matches(_div_text, {_INT}) THEN TRY_CAST(_div_text AS INTEGER) END AS division
  FROM coded),
assigned AS (
  SELECT c.*, s.sector_id FROM checked c JOIN sic_sections s
    ON c._problem IS NULL AND c.division BETWEEN s.min_division AND s.max_division)
"""


def _with_sectors(source: str = "gap_reports") -> str:
    return "WITH " + _CODED.replace("{source}", source)


ASSIGN_SECTOR_SQL = _with_sectors() + """
SELECT employer_id, employer_name, date_submitted, diff_mean_hourly_percent, division, sector_id
FROM assigned
"""

UNASSIGNED_EMPLOYERS_SQL = _with_sectors() + """
SELECT employer_id, employer_name, date_submitted, sic_codes, coalesce(_problem, 'no_section') AS reason
FROM checked c
WHERE _problem IS NOT NULL
   OR NOT EXISTS (SELECT 1 FROM sic_sections s WHERE c.division BETWEEN s.min_division AND s.max_division)
"""

SECTOR_GAP_TOTALS_SQL = _with_sectors() + """
SELECT a.sector_id, s.sector, sum(abs(diff_mean_hourly_percent)) AS total_abs_gap
FROM assigned a JOIN sic_sections s ON a.sector_id = s.sector_id
GROUP BY 1, 2
"""

SECTOR_GAP_RANKING_SQL = _with_sectors() + """
SELECT a.sector_id, s.sector, sum(abs(diff_mean_hourly_percent)) AS total_abs_gap,
       count(employer_name)::BIGINT AS n_companies
FROM assigned a JOIN sic_sections s ON a.sector_id = s.sector_id
GROUP BY 1, 2
ORDER BY total_abs_gap ASC NULLS FIRST, sector_id
"""

LARGEST_GAP_PER_SECTOR_SQL = _with_sectors() + """
, tops AS (SELECT sector_id, max(abs(diff_mean_hourly_percent)) AS top FROM assigned GROUP BY 1)
SELECT a.sector_id, employer_id, employer_name, diff_mean_hourly_percent AS gap
FROM assigned a JOIN tops t ON a.sector_id = t.sector_id AND abs(a.diff_mean_hourly_percent) = t.top
"""

NEGATIVE_GAP_SHARE_BY_SECTOR_SQL = _with_sectors() + """
SELECT sector_id, count(*)::BIGINT AS n_rows,
       100.0 * count_if(diff_mean_hourly_percent < 0) / count(*) AS percentage
FROM assigned GROUP BY 1
"""

_COLUMNS = ("employer_id, employer_name, address, company_number, sic_codes, "
            "diff_mean_hourly_percent, diff_median_hourly_percent, diff_mean_bonus_percent, "
            "diff_median_bonus_percent, male_bonus_percent, female_bonus_percent, "
            "male_lower_quartile, female_lower_quartile, male_lower_middle_quartile, "
            "female_lower_middle_quartile, male_upper_middle_quartile, female_upper_middle_quartile, "
            "male_top_quartile, female_top_quartile, company_link, responsible_person, "
            "employer_size, current_name, submitted_after_deadline, due_date, date_submitted")
_REST_DESC = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _COLUMNS.split(",")
                       if c.strip() not in ("employer_id", "due_date", "date_submitted"))

_CURRENT = f"""
current AS (
  SELECT {_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY employer_id, due_date
                                 ORDER BY date_submitted DESC NULLS LAST, {_REST_DESC}) AS _rn
    FROM gap_reports) WHERE _rn = 1)
"""

LATEST_GAP_REPORTS_SQL = f"WITH {_CURRENT} SELECT * FROM current"

SECTOR_GAP_BY_YEAR_SQL = "WITH " + _CURRENT + ", " + _CODED.replace("{source}", "current") + """
SELECT (year(a.due_date AT TIME ZONE 'UTC') - 1)::INTEGER AS year, a.sector_id, s.sector,
       count(employer_name)::BIGINT AS n_companies,
       sum(abs(diff_mean_hourly_percent)) AS total_abs_gap,
       avg(abs(diff_mean_hourly_percent)) AS mean_abs_gap
FROM assigned a JOIN sic_sections s ON a.sector_id = s.sector_id
GROUP BY 1, 2, 3
"""

EMPLOYER_GAP_CHANGE_SQL = "WITH " + _CURRENT + """,
per_year AS (
  SELECT employer_id, year, gap FROM (
    SELECT employer_id, (year(due_date AT TIME ZONE 'UTC') - 1)::INTEGER AS year,
           diff_mean_hourly_percent AS gap,
           row_number() OVER (PARTITION BY employer_id, year(due_date AT TIME ZONE 'UTC')
                              ORDER BY due_date DESC) AS r
    FROM current) WHERE r = 1 AND gap IS NOT NULL)
SELECT c.employer_id, c.year, p.gap AS prev_gap, c.gap, c.gap - p.gap AS change
FROM per_year c JOIN per_year p ON c.employer_id = p.employer_id AND p.year = c.year - 1
"""

_ALL_ASC = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in _COLUMNS.split(",")
                     if c.strip() not in ("employer_id", "date_submitted"))

EMPLOYER_ROW_INDEX_SQL = f"""
SELECT (row_number() OVER (ORDER BY employer_id ASC NULLS FIRST, date_submitted ASC NULLS FIRST,
                                    {_ALL_ASC}) - 1)::BIGINT AS row_index,
       employer_id, date_submitted, employer_name
FROM gap_reports
"""

GAP_REPORTS_CSV_ROUNDTRIP_SQL = f"SELECT {_COLUMNS} FROM gap_reports"

QUARTILE_SHARES_BY_SECTOR_SQL = "WITH " + _CURRENT + ", " + _CODED.replace("{source}", "current") + """
SELECT a.sector_id, s.sector, count(*)::BIGINT AS n_returns,
       avg(female_lower_quartile) AS female_lower,
       avg(female_lower_middle_quartile) AS female_lower_middle,
       avg(female_upper_middle_quartile) AS female_upper_middle,
       avg(female_top_quartile) AS female_top
FROM assigned a JOIN sic_sections s ON a.sector_id = s.sector_id
GROUP BY 1, 2
"""

PAY_GAP_CUBE_SQL = "WITH " + _CURRENT + ", " + _CODED.replace("{source}", "current") + """,
returns AS (
  SELECT (year(c.due_date AT TIME ZONE 'UTC') - 1)::INTEGER AS year, s.sector_id, c.employer_size,
         c.diff_mean_hourly_percent AS gap, c.employer_id, c.due_date
  FROM checked c LEFT JOIN sic_sections s
    ON c._problem IS NULL AND c.division BETWEEN s.min_division AND s.max_division)
SELECT grouping(year) = 0 AS by_year, grouping(sector_id) = 0 AS by_sector,
       grouping(employer_size) = 0 AS by_size, year, sector_id, employer_size,
       count(*)::BIGINT AS n_returns, avg(abs(gap)) AS mean_abs_gap, median(gap) AS median_gap,
       100.0 * count(*) FILTER (WHERE gap < 0) / count(*) AS negative_percentage
FROM returns GROUP BY CUBE (year, sector_id, employer_size)
"""

GAP_FILING_RECORD_SQL = """
WITH filed AS (
  SELECT employer_id, (year(due_date AT TIME ZONE 'UTC') - 1)::INTEGER AS year, date_submitted, due_date
  FROM gap_reports
  QUALIFY row_number() OVER (PARTITION BY employer_id, year(due_date AT TIME ZONE 'UTC')
                             ORDER BY date_submitted, due_date DESC) = 1),
years AS (
  SELECT employer_id, unnest(generate_series(min(year), (SELECT max(year) FROM filed)))::INTEGER AS year
  FROM filed GROUP BY employer_id),
record AS (
  SELECT y.employer_id, y.year, f.date_submitted,
         greatest(0, date_diff('day', (f.due_date AT TIME ZONE 'UTC')::DATE,
                               (f.date_submitted AT TIME ZONE 'UTC')::DATE))::INTEGER AS late,
         max(f.year) OVER (PARTITION BY y.employer_id ORDER BY y.year) AS last_year
  FROM years y LEFT JOIN filed f USING (employer_id, year))
SELECT employer_id, year,
       CASE WHEN date_submitted IS NULL THEN 'missing' WHEN late > 0 THEN 'late' ELSE 'on time' END AS status,
       date_submitted AS first_submitted,
       CASE WHEN date_submitted IS NOT NULL THEN late END AS days_late,
       (year - last_year)::INTEGER AS missed_in_row
FROM record
"""
