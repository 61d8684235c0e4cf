"""The reporting models, written as Spark SQL so they can be published as views.

Each text has a placeholder for its input relation. Given a DataFrame, the model runs through
``spark.sql`` with the DataFrame bound to the placeholder; published, the same text becomes a
``CREATE VIEW`` over the saved analytics or staging table, so the view follows its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.expressions import pct_sql, round_ratio_sql

_H = "CAST(rint({c} * 100) AS BIGINT)"


def _hundredths(c: str) -> str:
    return _H.format(c=c)


# Countries above 1000 peak cases, ranked by size and by mortality, flagged above the mean.
COUNTRY_MORTALITY_ANALYSIS = f"""
WITH peaks AS (
  SELECT country_region,
         MAX(total_confirmed) AS total_cases,
         MAX(total_deaths) AS total_deaths
  FROM {{daily_metrics}}
  GROUP BY country_region
  HAVING MAX(total_confirmed) > {{min_cases}}
),
rated AS (
  SELECT country_region, total_cases, total_deaths,
         {pct_sql('total_deaths', 'total_cases')} AS mortality_rate
  FROM peaks
)
SELECT country_region, total_cases, total_deaths, mortality_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY total_cases DESC NULLS LAST,
                                        country_region ASC NULLS LAST) AS BIGINT) AS cases_rank,
       CAST(ROW_NUMBER() OVER (ORDER BY mortality_rate DESC NULLS LAST,
                                        country_region ASC NULLS LAST) AS BIGINT) AS mortality_rank,
       COALESCE({_hundredths('mortality_rate')} * COUNT(mortality_rate) OVER ()
                > SUM({_hundredths('mortality_rate')}) OVER (), false) AS above_avg_mortality
FROM rated
"""

# World totals per day from the country table, mean country growth and a moving average of
# new cases.
GLOBAL_DAILY_TRENDS = f"""
WITH days AS (
  SELECT date,
         SUM(total_confirmed) AS total_cases,
         SUM(new_cases) AS new_cases,
         SUM(total_deaths) AS total_deaths,
         SUM({_hundredths('growth_rate_percentage')}) AS growth_sum,
         COUNT(growth_rate_percentage) AS growth_n
  FROM {{daily_metrics}}
  GROUP BY date
),
framed AS (
  SELECT *,
         SUM(new_cases) OVER w AS frame_sum,
         COUNT(new_cases) OVER w AS frame_n
  FROM days
  WINDOW w AS (ORDER BY date ROWS BETWEEN {{preceding}} PRECEDING AND CURRENT ROW)
)
SELECT date, total_cases, new_cases, total_deaths,
       {round_ratio_sql('growth_sum', 'growth_n')} / 100 AS avg_growth_rate,
       CAST({round_ratio_sql('frame_sum', 'frame_n')} AS DOUBLE) AS cases_7day_avg
FROM framed
"""

# The countries with the most location-day records, their share of all records, case-day sums
# and a mortality ratio.
TOP_COUNTRIES_BY_RECORDS = f"""
WITH groups AS (
  SELECT country_region,
         COUNT(*) AS record_count,
         SUM(confirmed_cases) AS total_cases,
         SUM(death_count) AS total_deaths
  FROM {{staged_metrics}}
  GROUP BY country_region
),
shared AS (
  SELECT *, SUM(record_count) OVER () AS all_records FROM groups
)
SELECT country_region, record_count, total_cases, total_deaths,
       {pct_sql('record_count', 'all_records')} AS percentage_of_records,
       {pct_sql('total_deaths', 'total_cases')} AS mortality_rate
FROM shared
ORDER BY record_count DESC, country_region ASC NULLS LAST
LIMIT {{top}}
"""


def country_mortality_analysis(daily_metrics: DataFrame, min_cases: int = 1000) -> DataFrame:
    """Countries whose peak total exceeds ``min_cases`` (strictly), with the peak total, the
    peak deaths (possibly from another day), mortality, two ranks and an above-mean flag."""
    text = COUNTRY_MORTALITY_ANALYSIS.replace("{min_cases}", str(int(min_cases)))
    return daily_metrics.sparkSession.sql(text, daily_metrics=daily_metrics)


def global_daily_trends(daily_metrics: DataFrame, window_rows: int = 7) -> DataFrame:
    """World totals per day from the country table. ``cases_7day_avg`` averages new cases over
    this and up to ``window_rows - 1`` preceding dates; the first day's new cases is the whole
    total, as in the country table."""
    text = GLOBAL_DAILY_TRENDS.replace("{preceding}", str(int(window_rows) - 1))
    return daily_metrics.sparkSession.sql(text, daily_metrics=daily_metrics)


def top_countries_by_records(staged: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` countries with the most location-day rows. ``total_cases`` and
    ``total_deaths`` add cumulative values over days, so they are case-days."""
    text = TOP_COUNTRIES_BY_RECORDS.replace("{top}", str(int(top)))
    return staged.sparkSession.sql(text, staged_metrics=staged)


def view_text(template: str, **relations: str) -> str:
    """A model's SQL with its inputs bound to saved relation names and its defaults filled."""
    text = (template.replace("{min_cases}", "1000").replace("{preceding}", "6")
            .replace("{top}", "5"))
    for name, relation in relations.items():
        text = text.replace("{" + name + "}", relation)
    return text
