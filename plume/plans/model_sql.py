"""DuckDB SQL stating what the model-side queries return, over views named after the tables."""

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_RE = r"[+-]?[0-9]+"
MEASURES = ("flo_out", "sedp_out", "solp_out", "orgn_out", "nh3_out", "no3_out", "no2_out", "cbod_out")
LONG_VARIABLES = (
    "sedp_out", "solp_out", "orgn_out", "nh3_out", "no3_out", "no2_out", "cbod_out",
    "ntot_out", "ptot_out", "bod7_out", "nh4_out",
)
PATH_FIELDS = """
    string_split(path, '/')[-4] AS subbasin,
    string_split(path, '/')[-3] AS setup_name,
    string_split(path, '/')[-2] AS scenario,
    NULLIF(regexp_extract(string_split(path, '/')[-1], '^channel_sd_(.*)\\.txt$', 1), '') AS variant"""

_HEADER_TEST = " AND ".join(["list_contains(tokens, 'unit')"] + [f"list_contains(tokens, '{m}')" for m in MEASURES])
_POSITIONS = ",\n        ".join(
    f"coalesce(list_position(tokens, '{n}'), 0) AS pos_{n}" for n in ("unit", "yr", *MEASURES)
)
_VALUES = ",\n        ".join(
    f"CASE WHEN regexp_full_match(tokens[pos_{m}], '{NUMBER_RE}') THEN TRY_CAST(tokens[pos_{m}] AS DOUBLE) END AS {m}"
    for m in MEASURES
)

# Lines classified per file: header, data, damaged or other, with the header's name positions.
CLASSIFIED_LINES_CTE = f"""
tokenized AS (
    SELECT path, line,
        CASE WHEN trim(regexp_replace(line, '\\s+', ' ', 'g')) = '' THEN []::VARCHAR[]
             ELSE string_split(trim(regexp_replace(line, '\\s+', ' ', 'g')), ' ') END AS tokens
    FROM channel_files
),
flagged AS (SELECT *, ({_HEADER_TEST}) AS is_header FROM tokenized),
layouts AS (
    SELECT DISTINCT path, len(tokens) AS width,
        {_POSITIONS}
    FROM flagged WHERE is_header
),
header_positions AS (
    SELECT * FROM layouts WHERE pos_yr > 0 QUALIFY count(*) OVER (PARTITION BY path) = 1
),
classified AS (
    SELECT f.*, h.* EXCLUDE (path),
        CASE
            WHEN f.is_header THEN 'header'
            WHEN len(f.tokens) = h.width AND coalesce(regexp_full_match(f.tokens[h.pos_unit], '{INTEGER_RE}'), false)
                 AND coalesce(regexp_full_match(f.tokens[h.pos_yr], '{INTEGER_RE}'), false) THEN 'data'
            WHEN coalesce(regexp_full_match(f.tokens[1], '{NUMBER_RE}'), false) AND len(f.tokens) <> h.width THEN 'damaged'
            ELSE 'other'
        END AS kind
    FROM flagged f JOIN header_positions h ON f.path = h.path
),
channel_rows AS (
    SELECT path, {PATH_FIELDS},
        TRY_CAST(tokens[pos_unit] AS BIGINT) AS unit,
        TRY_CAST(CASE WHEN pos_yr > 0 THEN tokens[pos_yr] END AS INTEGER) AS yr,
        {_VALUES}
    FROM classified WHERE kind = 'data'
)
"""

_MEANS = ", ".join(f"avg({m}) AS {m}" for m in MEASURES)
_DERIVED = """
        orgn_out + nh3_out + no3_out + no2_out AS ntot_out,
        sedp_out + solp_out AS ptot_out,
        cbod_out * 1.2 AS bod7_out,
        nh3_out * 1.287 AS nh4_out"""
_LONG = (
    "unnest([" + ", ".join(f"'{v}'" for v in LONG_VARIABLES) + "]) AS var_name, unnest(["
    + ", ".join(LONG_VARIABLES) + "]) AS load_kg_y"
)
_POLLUTANT = """CASE var_name
            WHEN 'solp_out' THEN 'Fosfatinis fosforas (PO4-P)'
            WHEN 'no3_out' THEN 'Nitratinis azotas (NO3-N)'
            WHEN 'nh4_out' THEN 'Amonio azotas (NH4-N)'
            WHEN 'no2_out' THEN 'Nitritinis azotas (NO2-N)'
            WHEN 'ntot_out' THEN 'Bendrasis azotas'
            WHEN 'ptot_out' THEN 'Bendrasis fosforas'
            WHEN 'bod7_out' THEN 'BDS7' END"""

CHANNEL_MEANS_CTE = CLASSIFIED_LINES_CTE + f""",
channel_means AS (
    SELECT subbasin, setup_name, scenario, variant, unit, {_MEANS}, count(*) AS years
    FROM channel_rows GROUP BY subbasin, setup_name, scenario, variant, unit
),
channel_wide AS (SELECT *, {_DERIVED} FROM channel_means),
channel_long AS (
    SELECT subbasin, setup_name, scenario, variant, unit, flo_out, {_LONG} FROM channel_wide
)
"""

MODEL_OUTPUT_ROWS = "WITH " + CLASSIFIED_LINES_CTE + """
SELECT subbasin, setup_name, scenario, variant, unit, yr, """ + ", ".join(MEASURES) + """ FROM channel_rows
"""

TAG_SETUP = f"""
SELECT path, {PATH_FIELDS}, count(*) AS lines FROM channel_files GROUP BY path
"""

CHANNEL_MEANS = "WITH " + CHANNEL_MEANS_CTE + "SELECT * FROM channel_means"

NUTRIENT_TOTALS = "WITH " + CHANNEL_MEANS_CTE + """
SELECT subbasin, setup_name, scenario, variant, unit, ntot_out, ptot_out, bod7_out, nh4_out FROM channel_wide
"""

UNPIVOT_MEASURES = "WITH " + CHANNEL_MEANS_CTE + "SELECT * FROM channel_long"

LOAD_TO_CONCENTRATION = "WITH " + CHANNEL_MEANS_CTE + """
SELECT subbasin, setup_name, scenario, variant, unit, var_name,
    CASE WHEN flo_out <> 0 THEN (load_kg_y * 1e6) / (flo_out * 31536000.0 * 1000.0) END AS conc_mg_l
FROM channel_long
"""

VARIABLE_TO_POLLUTANT = "WITH " + CHANNEL_MEANS_CTE + f"""
SELECT subbasin, setup_name, scenario, variant, unit AS gridcode, {_POLLUTANT} AS pollutant_name, load_kg_y
FROM channel_long WHERE ({_POLLUTANT}) IS NOT NULL
"""

DISTINCT_SETUPS = """
SELECT subbasin, setup_name, count(*) AS catchments FROM catchments GROUP BY subbasin, setup_name
"""

CHANNEL_YEARLY_LOADS = "WITH " + CLASSIFIED_LINES_CTE + f""",
yearly AS (
    SELECT subbasin, setup_name, unit, yr, {_MEANS}
    FROM channel_rows WHERE scenario = 'v_dec_tbl_PAIC9' AND variant = 'yr'
    GROUP BY subbasin, setup_name, unit, yr
),
wide AS (SELECT *, {_DERIVED} FROM yearly),
long AS (SELECT subbasin, setup_name, unit, yr, {_LONG} FROM wide)
SELECT subbasin, setup_name, unit AS gridcode, yr, {_POLLUTANT} AS pollutant_name, load_kg_y
FROM long WHERE ({_POLLUTANT}) IS NOT NULL
"""

CHANNEL_LOAD_TREND = "WITH points AS (" + CHANNEL_YEARLY_LOADS + """)
SELECT subbasin, setup_name, gridcode, pollutant_name,
    regr_slope(load_kg_y, yr) AS slope,
    avg(load_kg_y) + regr_slope(load_kg_y, yr) * (2020 - avg(yr)) AS intercept_2020,
    count(*) AS years
FROM points WHERE load_kg_y IS NOT NULL
GROUP BY subbasin, setup_name, gridcode, pollutant_name
HAVING count(DISTINCT yr) >= 2
"""

VARIANT_CONSISTENCY = "WITH " + CHANNEL_MEANS_CTE + """,
pairs AS (
    SELECT y.subbasin, y.setup_name, y.unit,
        unnest([""" + ", ".join(f"'{m}'" for m in MEASURES) + """]) AS measure,
        unnest([""" + ", ".join(f"y.{m}" for m in MEASURES) + """]) AS yr_mean,
        unnest([""" + ", ".join(f"a.{m}" for m in MEASURES) + """]) AS aa_value
    FROM channel_means y JOIN channel_means a
      ON y.subbasin = a.subbasin AND y.setup_name = a.setup_name AND y.unit = a.unit
     AND y.scenario = a.scenario
    WHERE y.scenario = 'v_dec_tbl_PAIC9' AND y.variant = 'yr' AND a.variant = 'aa'
)
SELECT *, CASE WHEN yr_mean <> 0 THEN (aa_value - yr_mean) / yr_mean END AS rel_diff FROM pairs
"""

MODEL_FILE_QUALITY = "WITH " + CLASSIFIED_LINES_CTE + """,
per_path AS (SELECT path, count(*) FILTER (WHERE is_header) AS headers FROM flagged GROUP BY path),
stats AS (
    SELECT path,
        count(*) FILTER (WHERE kind = 'data') AS data_lines,
        count(*) FILTER (WHERE kind = 'damaged') AS damaged_lines,
        sum(CASE WHEN kind = 'data' THEN (""" + " + ".join(
    f"CASE WHEN tokens[pos_{m}] = 'NaN' THEN 1 ELSE 0 END" for m in MEASURES
) + """) END) AS nan_values,
        sum(CASE WHEN kind = 'data' THEN (""" + " + ".join(
    f"CASE WHEN regexp_full_match(tokens[pos_{m}], '\\*+') THEN 1 ELSE 0 END" for m in MEASURES
) + """) END) AS overflow_values,
        count(DISTINCT CASE WHEN kind = 'data' THEN TRY_CAST(tokens[pos_unit] AS BIGINT) END) AS channels,
        count(DISTINCT CASE WHEN kind = 'data' AND pos_yr > 0 THEN TRY_CAST(tokens[pos_yr] AS INTEGER) END) AS years
    FROM classified GROUP BY path
)
SELECT p.path, p.headers, coalesce(s.data_lines, 0) AS data_lines, coalesce(s.damaged_lines, 0) AS damaged_lines,
    coalesce(s.nan_values, 0) AS nan_values, coalesce(s.overflow_values, 0) AS overflow_values,
    coalesce(s.channels, 0) AS channels, coalesce(s.years, 0) AS years
FROM per_path p LEFT JOIN stats s ON p.path = s.path
"""


def manifest_cte(scenario: str, variant: str, root: str = "/data/lt_setups/Watersheds/") -> str:
    """Expected file of every catchment setup for one scenario and variant, and whether it exists."""
    return f"""
setups AS (SELECT DISTINCT subbasin, setup_name FROM catchments),
manifest AS (
    SELECT s.subbasin, s.setup_name,
        '{root}' || s.subbasin || '/' || s.setup_name || '/{scenario}/channel_sd_{variant}.txt' AS path
    FROM setups s
),
present_paths AS (SELECT DISTINCT path FROM channel_files),
manifest_present AS (
    SELECT m.*, (p.path IS NOT NULL) AS present FROM manifest m LEFT JOIN present_paths p ON m.path = p.path
)
"""


def model_loads_cte(scenario: str, variant: str, name: str = "model_loads") -> str:
    """Mean load per catchment setup, unit and pollutant from the manifest's files."""
    return f"""
{name}_rows AS (
    SELECT m.subbasin, m.setup_name, r.unit, r.{", r.".join(MEASURES)}
    FROM channel_rows r JOIN manifest_{name} m ON r.path = m.path
),
{name}_means AS (
    SELECT subbasin, setup_name, unit, {_MEANS} FROM {name}_rows GROUP BY subbasin, setup_name, unit
),
{name}_wide AS (SELECT *, {_DERIVED} FROM {name}_means),
{name}_long AS (SELECT subbasin, setup_name, unit, flo_out, {_LONG} FROM {name}_wide),
{name} AS (
    SELECT {_POLLUTANT} AS pollutant_name, subbasin, setup_name, unit AS gridcode, load_kg_y
    FROM {name}_long WHERE ({_POLLUTANT}) IS NOT NULL
)
"""


def _named_manifest(scenario: str, variant: str, name: str) -> str:
    return f"""
manifest_{name} AS (
    SELECT subbasin, setup_name,
        '/data/lt_setups/Watersheds/' || subbasin || '/' || setup_name || '/{scenario}/channel_sd_{variant}.txt' AS path
    FROM (SELECT DISTINCT subbasin, setup_name FROM catchments)
)
"""


def model_loads_sql(scenario: str, variant: str) -> str:
    return "WITH " + CLASSIFIED_LINES_CTE + "," + _named_manifest(scenario, variant, "model_loads") + "," + model_loads_cte(
        scenario, variant
    ) + "SELECT * FROM model_loads"


MODEL_MANIFEST = "WITH " + manifest_cte("v_dec_tbl_PAIC9", "yr") + "SELECT subbasin, setup_name, path, present FROM manifest_present"

MISSING_MODEL_FILES = "WITH " + manifest_cte("v_dec_tbl_PAIC9", "yr") + """
SELECT subbasin, setup_name, path FROM manifest_present
WHERE NOT present AND NOT coalesce(contains(path, 'Prieglius'), false)
"""

AVAILABLE_MODEL_FILES = "WITH " + CLASSIFIED_LINES_CTE + "," + manifest_cte("v_dec_tbl_PAIC9", "yr") + """,
counts AS (
    SELECT path, count(*) FILTER (WHERE kind = 'data') AS data_lines, count(*) FILTER (WHERE kind = 'damaged') AS damaged_lines
    FROM classified GROUP BY path
)
SELECT m.subbasin, m.setup_name, m.path, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.damaged_lines, 0) AS damaged_lines
FROM manifest_present m LEFT JOIN counts c ON m.path = c.path WHERE m.present
"""

MODEL_LOADS = model_loads_sql("v_dec_tbl_PAIC9", "yr")

MODEL_LOADS_LONG = "WITH " + CLASSIFIED_LINES_CTE + "," + _named_manifest("v_dec_tbl_PAIC9", "yr", "model_loads") + "," + model_loads_cte(
    "v_dec_tbl_PAIC9", "yr"
) + """
SELECT subbasin, setup_name, unit, flo_out, var_name, load_kg_y,
    CASE WHEN flo_out <> 0 THEN (load_kg_y * 1e6) / (flo_out * 31536000.0 * 1000.0) END AS conc_mg_l
FROM model_loads_long
"""

SETUP_LOAD_SUMMARY = "WITH loads AS (" + MODEL_LOADS + """)
SELECT subbasin, setup_name, pollutant_name, sum(load_kg_y) AS total_load, count(*) AS channels,
    count(*) FILTER (WHERE load_kg_y IS NULL) AS null_channels
FROM loads GROUP BY subbasin, setup_name, pollutant_name
"""

SCENARIO_COMPARISON = "WITH base AS (" + model_loads_sql("v_base_tbl_REF0", "yr") + "), target AS (" + MODEL_LOADS + """)
SELECT coalesce(b.subbasin, t.subbasin) AS subbasin, coalesce(b.setup_name, t.setup_name) AS setup_name,
    coalesce(b.gridcode, t.gridcode) AS gridcode, coalesce(b.pollutant_name, t.pollutant_name) AS pollutant_name,
    b.load_kg_y AS base_load, t.load_kg_y AS target_load,
    t.load_kg_y - b.load_kg_y AS change,
    CASE WHEN b.load_kg_y <> 0 THEN t.load_kg_y / b.load_kg_y END AS ratio
FROM base b FULL JOIN target t
  ON b.subbasin = t.subbasin AND b.setup_name = t.setup_name AND b.gridcode = t.gridcode AND b.pollutant_name = t.pollutant_name
"""
