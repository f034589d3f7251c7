"""DuckDB SQL stating what the impact report and the analyses on it return."""

from plume.plans import model_sql
from plume.plans.located_sql import OUTLET_MATCHES_CTE
from plume.plans.register_sql import LATEST_REGISTER_CTE


def _impact_cte(variant: str, register: str = "discharge_register") -> str:
    """The report's CTEs; `register` names the relation the register rows are typed from."""
    model = model_sql.CLASSIFIED_LINES_CTE.strip().rstrip(",") + "," + model_sql._named_manifest(
        "v_dec_tbl_PAIC9", variant, "model_loads"
    ) + "," + model_sql.model_loads_cte("v_dec_tbl_PAIC9", variant)
    located = OUTLET_MATCHES_CTE.replace("FROM discharge_register r", f"FROM {register} r")
    return located + "," + model + """,
matched AS (
    SELECT l.*, m.load_kg_y
    FROM located l LEFT JOIN model_loads m
      ON l.pollutant_name IS NOT DISTINCT FROM m.pollutant_name AND l.subbasin IS NOT DISTINCT FROM m.subbasin
     AND l.setup_name IS NOT DISTINCT FROM m.setup_name AND l.gridcode IS NOT DISTINCT FROM m.gridcode
),
shared AS (
    SELECT *, CASE WHEN load_kg_y <> 0 THEN round_even(100.0 * load / load_kg_y * 1000.0, 0) / 1000.0 END AS prc
    FROM matched
),
impact AS (
    SELECT s.code, s.name, s.pollutant_name, s.load, s.cach_id, s.subbasin, s.setup_name, s.gridcode,
        s.load_kg_y, s.prc, g.kadastroid, g.wbriver_co, g.wlake_wb
    FROM shared s LEFT JOIN river_segments g ON s.cach_id IS NOT DISTINCT FROM g.id
)
"""


IMPACT_CTE = _impact_cte("yr")

IMPACT_REPORT = "WITH " + IMPACT_CTE + "SELECT * FROM impact"

IMPACT_REPORT_ANNUAL_AVERAGE = "WITH " + _impact_cte("aa") + "SELECT * FROM impact"

# The report on the latest submission of every register record, all years, then the year's rows.
IMPACT_REPORT_CURRENT = (
    "WITH " + LATEST_REGISTER_CTE + "," + _impact_cte("yr", register="latest_register") + "SELECT * FROM impact"
)

REPORT_EXPORT = IMPACT_REPORT

ATTACH_MODEL_LOADS = "WITH " + IMPACT_CTE + """
SELECT code, pollutant_name, load, cach_id, subbasin, setup_name, gridcode, load_kg_y FROM matched
"""

IMPACT_SHARE = "WITH " + IMPACT_CTE + """
SELECT code, pollutant_name, cach_id, load, load_kg_y, prc FROM shared
"""

ATTACH_SEGMENTS = "WITH " + IMPACT_CTE + """
SELECT code, pollutant_name, cach_id, prc, kadastroid, wbriver_co, wlake_wb FROM impact
"""

CHANNEL_POINT_SOURCE_TOTALS = "WITH " + IMPACT_CTE + """
SELECT subbasin, setup_name, gridcode, pollutant_name, sum(load) AS point_load, count(*) AS records,
    count(DISTINCT code) AS outlets, max(load_kg_y) AS load_kg_y,
    CASE WHEN max(load_kg_y) <> 0 THEN 100.0 * sum(load) / max(load_kg_y) END AS share
FROM matched GROUP BY subbasin, setup_name, gridcode, pollutant_name
"""

SHARE_EXCEEDANCES = "WITH " + IMPACT_CTE + """
SELECT code, pollutant_name, cach_id, load, load_kg_y, prc, coalesce(load_kg_y = 0 AND load > 0, false) AS zero_model
FROM impact WHERE prc > 100 OR coalesce(load_kg_y = 0 AND load > 0, false)
"""

WATER_BODY_IMPACT = "WITH " + IMPACT_CTE + """
SELECT coalesce(wbriver_co, wlake_wb) AS water_body, pollutant_name, sum(load) AS load, sum(load_kg_y) AS model_load,
    count(*) AS records, count(DISTINCT cach_id) AS catchments
FROM impact GROUP BY coalesce(wbriver_co, wlake_wb), pollutant_name
"""

TOP_OUTLETS_BY_SHARE = "WITH " + IMPACT_CTE + """,
ranked AS (
    SELECT pollutant_name, row_number() OVER (PARTITION BY pollutant_name ORDER BY prc DESC, code, cach_id) AS rank,
        code, name, cach_id, load, load_kg_y, prc
    FROM impact WHERE prc IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
"""
