"""DuckDB SQL stating what the register queries return, over views named after the tables.

Used by the tests as an independent statement of each query's result. The shared common table
expressions type the register the same way the Spark functions do.
"""

# Typed register rows: parsed coordinates, numbers, dates, harmonised pollutant and concentration.
TYPED_REGISTER_CTE = r"""
typed_raw AS (
    SELECT
        r.*,
        string_split(r.coordinates, ' ') AS coord_pieces,
        string_split(r.period, ' - ') AS period_pieces,
        replace(r.wastewater_volume, ',', '.') AS volume_text,
        replace(r.avg_concentration, ',', '.') AS concentration_text
    FROM discharge_register r
),
typed_pieces AS (
    SELECT
        *,
        coord_pieces[1] AS x_text,
        coord_pieces[2] AS y_text,
        period_pieces[1] AS start_text,
        period_pieces[2] AS end_text
    FROM typed_raw
),
typed AS (
    SELECT
        outlet_code AS code,
        operator_name AS name,
        coordinates,
        period,
        register_year,
        submitted_at,
        CASE WHEN regexp_full_match(x_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(x_text AS DOUBLE) END AS x,
        CASE WHEN regexp_full_match(y_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(y_text AS DOUBLE) END AS y,
        CASE WHEN regexp_full_match(volume_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(volume_text AS DOUBLE) END AS wastewater_volume,
        CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
            THEN TRY_CAST(printf('%04d-%02d-%02d',
                CAST(regexp_extract(start_text, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$', 1) AS INTEGER),
                CAST(regexp_extract(start_text, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$', 2) AS INTEGER),
                CAST(regexp_extract(start_text, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$', 3) AS INTEGER)) AS DATE) END AS start,
        CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
            THEN TRY_CAST(printf('%04d-%02d-%02d',
                CAST(regexp_extract(end_text, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$', 1) AS INTEGER),
                CAST(regexp_extract(end_text, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$', 2) AS INTEGER),
                CAST(regexp_extract(end_text, '^([0-9]+)[-/]([0-9]+)[-/]([0-9]+)$', 3) AS INTEGER)) AS DATE) END AS "end",
        pollutant_name AS raw_name,
        CASE WHEN regexp_full_match(concentration_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(concentration_text AS DOUBLE) END AS raw_concentration
    FROM typed_pieces
),
harmonized AS (
    SELECT
        *,
        CAST(datediff('day', start, "end") + 1 AS INTEGER) AS time_dif,
        CASE raw_name
            WHEN 'Amonis (NH4)' THEN 'Amonio azotas (NH4-N)'
            WHEN 'Nitratai (NO3)' THEN 'Nitratinis azotas (NO3-N)'
            WHEN 'Nitritai (NO2)' THEN 'Nitritinis azotas (NO2-N)'
            WHEN 'Fosfatai (PO4)' THEN 'Fosfatinis fosforas (PO4-P)'
            ELSE raw_name END AS pollutant_name,
        CASE raw_name
            WHEN 'Amonis (NH4)' THEN raw_concentration * 14.0 / 18.0
            WHEN 'Nitratai (NO3)' THEN raw_concentration * 14.0 / 62.0
            WHEN 'Nitritai (NO2)' THEN raw_concentration * 14.0 / 46.0
            WHEN 'Fosfatai (PO4)' THEN raw_concentration * 31.0 / 95.0
            ELSE raw_concentration END AS avg_concentration
    FROM typed
),
kept AS (
    SELECT * FROM harmonized
    WHERE pollutant_name IN ('BDS7', 'Amonio azotas (NH4-N)', 'Bendrasis azotas', 'Bendrasis fosforas',
                             'Fosfatinis fosforas (PO4-P)', 'Nitratinis azotas (NO3-N)', 'Nitritinis azotas (NO2-N)')
      AND avg_concentration > 0
),
longest AS (
    SELECT register_year, max(time_dif) AS max_days FROM kept GROUP BY register_year
),
records AS (
    SELECT k.*, l.max_days,
        CASE WHEN k.time_dif = l.max_days THEN k.wastewater_volume * k.avg_concentration / 1000.0
             ELSE (CAST(k.time_dif AS DOUBLE) / l.max_days) * k.wastewater_volume * k.avg_concentration / 1000.0 END AS load
    FROM kept k LEFT JOIN longest l ON k.register_year = l.register_year
)
"""

SPLIT_COORDINATES = "WITH " + TYPED_REGISTER_CTE + """
SELECT code AS outlet_code, coordinates, x, y FROM typed
"""

SPLIT_PERIOD = "WITH " + TYPED_REGISTER_CTE + """
SELECT code AS outlet_code, period, start, "end", time_dif FROM harmonized
"""

PARSE_DECIMAL_COMMA = "WITH " + TYPED_REGISTER_CTE + """
SELECT code AS outlet_code, wastewater_volume, raw_concentration AS avg_concentration FROM typed
"""

HARMONIZE_POLLUTANTS = "WITH " + TYPED_REGISTER_CTE + """
SELECT code AS outlet_code, raw_name, pollutant_name, avg_concentration FROM harmonized
"""

FILTER_POLLUTANTS = "WITH " + TYPED_REGISTER_CTE + """
SELECT code AS outlet_code, pollutant_name, avg_concentration, period FROM kept WHERE register_year = 2023
"""

LONGEST_PERIOD = "WITH " + TYPED_REGISTER_CTE + """
SELECT max(time_dif) AS max_days, count(*) AS kept_rows FROM kept WHERE register_year = 2023
"""

PRORATED_LOAD = "WITH " + TYPED_REGISTER_CTE + """
SELECT code AS outlet_code, pollutant_name, time_dif, wastewater_volume, avg_concentration, load
FROM records WHERE register_year = 2023
"""

DISCHARGE_LOADS = "WITH " + TYPED_REGISTER_CTE + """
SELECT code, name, x, y, wastewater_volume, start, "end", pollutant_name, avg_concentration, time_dif, load
FROM records WHERE register_year = 2023 AND x IS NOT NULL AND y IS NOT NULL
"""

REGISTER_INGEST = "WITH " + TYPED_REGISTER_CTE + """
SELECT code, register_year, submitted_at, x, y, wastewater_volume, start, "end", pollutant_name,
    raw_concentration AS avg_concentration,
    CASE
        WHEN x IS NULL OR y IS NULL THEN 'bad_coordinates'
        WHEN start IS NULL OR "end" IS NULL THEN 'bad_period'
        WHEN raw_concentration IS NULL OR raw_concentration <= 0 THEN 'bad_concentration'
        WHEN pollutant_name IS NULL OR pollutant_name NOT IN ('BDS7', 'Amonio azotas (NH4-N)', 'Bendrasis azotas', 'Bendrasis fosforas',
                                    'Fosfatinis fosforas (PO4-P)', 'Nitratinis azotas (NO3-N)', 'Nitritinis azotas (NO2-N)')
            THEN 'unlisted_pollutant'
    END AS reason
FROM harmonized
"""

OUTLET_POINTS = "WITH " + TYPED_REGISTER_CTE + """
SELECT code, x, y, 3346 AS srid, (x IS NOT NULL AND y IS NOT NULL) AS valid, count(*) AS records
FROM kept WHERE register_year = 2023 GROUP BY code, x, y
"""

REGISTER_YEAR_SUMMARY = "WITH " + TYPED_REGISTER_CTE + """
SELECT register_year, pollutant_name, count(*) AS records, count(DISTINCT code) AS outlets,
    sum(load) AS total_load, count(*) FILTER (WHERE load IS NULL) AS null_loads
FROM records WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY register_year, pollutant_name
"""

OUTLET_HISTORY = "WITH " + TYPED_REGISTER_CTE + """
SELECT code, pollutant_name, register_year, sum(load) AS load, count(*) AS records
FROM records WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY code, pollutant_name, register_year
"""

OUTLET_LOCATION_CONFLICTS = "WITH " + TYPED_REGISTER_CTE + """
SELECT code AS outlet_code, count(DISTINCT (x, y)) AS locations, count(*) AS rows
FROM typed WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY code HAVING count(DISTINCT (x, y)) >= 2
"""

# Latest submission per record: latest submitted_at, then greatest concentration text, then the rest.
LATEST_REGISTER_CTE = r"""
ranked_register AS (
    SELECT *, row_number() OVER (
        PARTITION BY outlet_code, period, pollutant_name
        ORDER BY submitted_at DESC, avg_concentration DESC NULLS LAST, operator_name DESC NULLS LAST,
                 coordinates DESC NULLS LAST, wastewater_volume DESC NULLS LAST, register_year DESC NULLS LAST
    ) AS rn
    FROM discharge_register
),
latest_register AS (
    SELECT outlet_code, operator_name, coordinates, wastewater_volume, period, pollutant_name,
           avg_concentration, register_year, submitted_at
    FROM ranked_register WHERE rn = 1
)
"""

REGISTER_UPSERT = "WITH " + LATEST_REGISTER_CTE + """
SELECT * FROM latest_register
"""

REGISTER_EXACT_DUPLICATES = """
SELECT outlet_code, operator_name, coordinates, wastewater_volume, period, pollutant_name,
       avg_concentration, register_year, submitted_at, count(*) AS copies
FROM discharge_register
GROUP BY ALL HAVING count(*) >= 2
"""

REGISTER_CORRECTIONS = """
WITH d AS (SELECT DISTINCT * FROM discharge_register),
firsts AS (
    SELECT outlet_code, period, pollutant_name, count(*) AS versions,
           min(submitted_at) AS first_at, max(submitted_at) AS last_at
    FROM d GROUP BY outlet_code, period, pollutant_name HAVING count(*) >= 2
)
SELECT f.outlet_code, f.period, f.pollutant_name, f.versions, f.first_at, f.last_at,
    (SELECT max(d.avg_concentration) FROM d WHERE d.outlet_code = f.outlet_code
        AND d.period IS NOT DISTINCT FROM f.period AND d.pollutant_name IS NOT DISTINCT FROM f.pollutant_name
        AND d.submitted_at = f.first_at) AS first_concentration,
    (SELECT max(d.avg_concentration) FROM d WHERE d.outlet_code = f.outlet_code
        AND d.period IS NOT DISTINCT FROM f.period AND d.pollutant_name IS NOT DISTINCT FROM f.pollutant_name
        AND d.submitted_at = f.last_at) AS last_concentration
FROM firsts f
"""
