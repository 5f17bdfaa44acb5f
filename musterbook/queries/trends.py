"""Time-series queries for hiring trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans import trends
from musterbook.plans.entries import REPORT_YEAR
from musterbook.plans.prediction import forecast_quarter
from musterbook.queries import sql_parts as sql
from musterbook.sources.dataset import open_dataset


def monthly_hiring_trend(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly hires per department with YTD total, moving average and YoY growth."""
    return trends.compute_monthly_trend(open_dataset(spark, data_dir).hires, year)


MONTHLY_HIRING_TREND_SQL = f"""
{sql.WITH_ENTRIES},
seen_from AS (
    SELECT department_id, (year(hire_date) - 2021) * 12 + month(hire_date) AS m,
           unnest(range(1, 13)) AS hire_month
    FROM department_hires WHERE year(hire_date) IN (2020, 2021))
SELECT department_id, hire_month, count(*) FILTER (m = hire_month) AS hires,
       count(*) FILTER (m BETWEEN 1 AND hire_month) AS year_to_date,
       count(*) FILTER (m BETWEEN hire_month - 2 AND hire_month) / 3 AS moving_avg,
       count(*) FILTER (m = hire_month - 12) AS prior_year,
       (hires - prior_year) / nullif(prior_year, 0) AS growth
FROM seen_from GROUP BY department_id, hire_month"""


def hiring_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hire's department seniority, time since the previous hire and 90-day count."""
    return trends.seniority(open_dataset(spark, data_dir).hires)


HIRING_SEQUENCE_SQL = f"""
{sql.WITH_ENTRIES}
SELECT department_id, id, hire_date, row_number() OVER in_order AS seniority,
       date_diff('second', lag(hire_date) OVER in_order, hire_date) AS gap_seconds,
       count(*) OVER (PARTITION BY department_id ORDER BY epoch(hire_date)::BIGINT
                      RANGE BETWEEN 90 * 86400 - 1 PRECEDING AND CURRENT ROW) AS hires_90d
FROM department_hires WINDOW in_order AS (PARTITION BY department_id ORDER BY hire_date, id)"""


def rehires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rehired employees with the days between hires and a same-department flag."""
    return trends.find_rehires(open_dataset(spark, data_dir).hires)


REHIRES_SQL = f"""
{sql.WITH_ENTRIES},
times AS (
    SELECT id, hire_date, list(department_id) AS departments
    FROM parsed WHERE hire_date IS NOT NULL GROUP BY ALL)
SELECT id, hire_date, lag(hire_date) OVER in_order AS previous_date,
       row_number() OVER in_order AS hire_no, hire_date::DATE - previous_date::DATE AS gap_days,
       list_has_any(departments, lag(departments) OVER in_order) AS same_department
FROM times WINDOW in_order AS (PARTITION BY id ORDER BY hire_date) QUALIFY hire_no > 1"""


def hiring_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a department's hires far exceeded its trailing four-week average."""
    return trends.detect_spikes(open_dataset(spark, data_dir).hires)


HIRING_SPIKES_SQL = f"""
{sql.WITH_ENTRIES},
daily AS (
    SELECT department_id, hire_date::DATE AS hire_day, count(*) AS hires
    FROM department_hires GROUP BY ALL)
SELECT a.department_id, a.hire_day, a.hires, coalesce(sum(b.hires), 0)::BIGINT AS prior_hires
FROM daily a LEFT JOIN daily b
  ON a.department_id = b.department_id AND b.hire_day BETWEEN a.hire_day - 28 AND a.hire_day - 1
WHERE a.hires >= 3 GROUP BY ALL HAVING 7 * a.hires > prior_hires"""


def forecast_quarterly_hires(
    spark: SparkSession, data_dir: str, quarter_start: date = date(2022, 10, 1)
) -> DataFrame:
    """Forecast each department's hires for a quarter from prior quarters, alongside actuals."""
    return forecast_quarter(open_dataset(spark, data_dir).hires, quarter_start)
