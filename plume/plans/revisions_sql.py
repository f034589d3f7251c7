"""DuckDB SQL stating what the register checks return."""

from plume.plans.register_sql import LATEST_REGISTER_CTE, TYPED_REGISTER_CTE

# Every period is written out day by day.
PERIOD_COVERAGE = (
    "WITH "
    + LATEST_REGISTER_CTE.strip().rstrip(",")
    + ","
    + TYPED_REGISTER_CTE.replace("FROM discharge_register r", "FROM latest_register r")
    + """,
numbered AS (SELECT row_number() OVER () AS id, * FROM kept WHERE "end" >= start),
days AS (
    SELECT id, code, pollutant_name, CAST(unnest(generate_series(start, "end", INTERVAL 1 DAY)) AS DATE) AS day FROM numbered
),
counted AS (
    SELECT code, pollutant_name, day, count(*) AS n FROM days GROUP BY ALL
),
periods AS (
    SELECT code, pollutant_name, year(day) AS calendar_year, count(DISTINCT id) AS periods FROM days GROUP BY ALL
),
covered AS (
    SELECT code, pollutant_name, year(day) AS calendar_year, count(*) AS covered_days,
        count(*) FILTER (WHERE n >= 2) AS repeated_days
    FROM counted GROUP BY ALL
)
SELECT *, datediff('day', make_date(calendar_year, 1, 1), make_date(calendar_year + 1, 1, 1)) - covered_days AS missing_days
FROM periods JOIN covered USING (code, pollutant_name, calendar_year)
"""
)
