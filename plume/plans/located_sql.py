"""DuckDB SQL stating what the located-discharge queries return.

The point-in-polygon test here is brute force: every point is tested against every edge of every
polygon whose box holds it, with no grid, so it checks the grid join by another route.
"""

from plume.plans.register_sql import TYPED_REGISTER_CTE

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Polygons as ring edges, with validity and measures per catchment.
POLYGON_CTE = r"""
poly_text AS (
    SELECT cach_id, subbasin, setup_name, gridcode, wkt, trim(regexp_replace(wkt, '\s+', ' ', 'g')) AS w FROM catchments
),
poly_kind AS (
    SELECT *, upper(regexp_extract(w, '^([A-Za-z]+)', 1)) AS kind, regexp_extract(w, '^[A-Za-z]+ ?\((.*)\)$', 1) AS body
    FROM poly_text
),
poly_form AS (
    SELECT *,
        body <> '' AND regexp_full_match(body, '[0-9eE+\-., ()]*')
        AND length(body) - length(replace(body, '(', '')) = length(body) - length(replace(body, ')', ''))
        AND ((kind = 'POLYGON' AND regexp_matches(body, '^\( ?[^()]') AND regexp_matches(body, '[^()] ?\)$'))
          OR (kind = 'MULTIPOLYGON' AND regexp_matches(body, '^\( ?\( ?[^()]') AND regexp_matches(body, '[^()] ?\) ?\)$')))
        AS well_formed,
        CASE WHEN kind = 'POLYGON' THEN [body] ELSE regexp_split_to_array(body, '\) ?\) ?, ?\( ?\(') END AS parts
    FROM poly_kind
),
part_rows AS (
    SELECT cach_id, unnest(parts) AS part_text, unnest(range(len(parts))) AS part FROM poly_form
),
ring_rows AS (
    SELECT cach_id, part, regexp_split_to_array(part_text, '\) ?, ?\(') AS rings FROM part_rows
),
ring_texts AS (
    SELECT cach_id, part, unnest(rings) AS ring_text, unnest(range(len(rings))) AS ring FROM ring_rows
),
vertex_lists AS (
    SELECT cach_id, part, ring, regexp_split_to_array(regexp_replace(ring_text, '^[( ]+|[) ]+$', '', 'g'), ' ?, ?') AS vts
    FROM ring_texts
),
vertex_rows AS (
    SELECT cach_id, part, ring, len(vts) AS n, unnest(vts) AS vt, unnest(range(len(vts))) AS i FROM vertex_lists
),
vertices AS (
    SELECT cach_id, part, ring, n, i,
        CASE WHEN len(string_split(trim(vt), ' ')) = 2
              AND regexp_full_match(string_split(trim(vt), ' ')[1], '""" + NUMBER_RE + r"""')
              AND regexp_full_match(string_split(trim(vt), ' ')[2], '""" + NUMBER_RE + r"""')
             THEN CAST(string_split(trim(vt), ' ')[1] AS DOUBLE) END AS x,
        CASE WHEN len(string_split(trim(vt), ' ')) = 2
              AND regexp_full_match(string_split(trim(vt), ' ')[1], '""" + NUMBER_RE + r"""')
              AND regexp_full_match(string_split(trim(vt), ' ')[2], '""" + NUMBER_RE + r"""')
             THEN CAST(string_split(trim(vt), ' ')[2] AS DOUBLE) END AS y
    FROM vertex_rows
),
ring_checks AS (
    SELECT v.cach_id, v.part, v.ring, any_value(v.n) AS n,
        any_value(v.n) >= 4 AND bool_and(v.x IS NOT NULL AND v.y IS NOT NULL)
        AND coalesce(max(CASE WHEN v.i = 0 THEN v.x END) = max(CASE WHEN v.i = v.n - 1 THEN v.x END), false)
        AND coalesce(max(CASE WHEN v.i = 0 THEN v.y END) = max(CASE WHEN v.i = v.n - 1 THEN v.y END), false) AS ring_ok
    FROM vertices v GROUP BY v.cach_id, v.part, v.ring
),
edges AS (
    SELECT a.cach_id, a.part, a.ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, o.x AS ox, o.y AS oy
    FROM vertices a
    JOIN vertices b ON a.cach_id = b.cach_id AND a.part = b.part AND a.ring = b.ring AND b.i = a.i + 1
    JOIN vertices o ON a.cach_id = o.cach_id AND a.part = o.part AND a.ring = o.ring AND o.i = 0
),
ring_areas AS (
    SELECT cach_id, part, ring, abs(sum((x1 - ox) * (y2 - oy) - (x2 - ox) * (y1 - oy))) / 2.0 AS ring_area
    FROM edges GROUP BY cach_id, part, ring
),
polygon_validity AS (
    SELECT f.cach_id, coalesce(f.well_formed, false) AND coalesce(bool_and(r.ring_ok), false) AS valid
    FROM poly_form f LEFT JOIN ring_checks r ON f.cach_id = r.cach_id
    GROUP BY f.cach_id, f.well_formed
),
polygon_measures AS (
    SELECT c.cach_id, c.subbasin, c.setup_name, c.gridcode, v.valid,
        (SELECT count(DISTINCT part) FROM ring_checks r WHERE r.cach_id = c.cach_id) AS parts,
        (SELECT count(*) FROM ring_checks r WHERE r.cach_id = c.cach_id AND r.ring > 0) AS holes,
        (SELECT sum(n) FROM ring_checks r WHERE r.cach_id = c.cach_id) AS vertices,
        (SELECT min(x) FROM vertices x WHERE x.cach_id = c.cach_id) AS min_x,
        (SELECT min(y) FROM vertices x WHERE x.cach_id = c.cach_id) AS min_y,
        (SELECT max(x) FROM vertices x WHERE x.cach_id = c.cach_id) AS max_x,
        (SELECT max(y) FROM vertices x WHERE x.cach_id = c.cach_id) AS max_y,
        (SELECT sum(CASE WHEN ring = 0 THEN ring_area ELSE -ring_area END) FROM ring_areas a WHERE a.cach_id = c.cach_id) AS area
    FROM catchments c JOIN polygon_validity v ON c.cach_id = v.cach_id
)
"""

# Distinct outlet locations of the year's records matched to every containing polygon.
OUTLET_MATCHES_CTE = TYPED_REGISTER_CTE + "," + POLYGON_CTE + r""",
year_records AS (SELECT * FROM records WHERE register_year = 2023 AND x IS NOT NULL AND y IS NOT NULL),
points AS (SELECT DISTINCT code, x, y FROM year_records),
candidate_pairs AS (
    SELECT p.code, p.x, p.y, m.cach_id
    FROM points p JOIN polygon_measures m
      ON m.valid AND p.x BETWEEN m.min_x AND m.max_x AND p.y BETWEEN m.min_y AND m.max_y
),
part_tests AS (
    SELECT c.code, c.x, c.y, c.cach_id, e.part,
        bool_or((x2 - x1) * (c.y - y1) - (c.x - x1) * (y2 - y1) = 0
                AND c.x BETWEEN least(x1, x2) AND greatest(x1, x2)
                AND c.y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
        sum(CASE WHEN ((y1 > c.y) <> (y2 > c.y))
                  AND c.x < x1 + (c.y - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS crossings
    FROM candidate_pairs c JOIN edges e ON e.cach_id = c.cach_id
    GROUP BY c.code, c.x, c.y, c.cach_id, e.part
),
inside AS (
    SELECT code, x, y, cach_id FROM part_tests
    GROUP BY code, x, y, cach_id HAVING bool_or(on_edge OR crossings % 2 = 1)
),
outlet_matches AS (
    SELECT p.code, p.x, p.y, m.cach_id, m.subbasin, m.setup_name, m.gridcode
    FROM points p
    LEFT JOIN (SELECT i.*, c.subbasin, c.setup_name, c.gridcode FROM inside i JOIN catchments c ON i.cach_id = c.cach_id) m
      ON p.code = m.code AND p.x = m.x AND p.y = m.y
),
override_distinct AS (SELECT DISTINCT outlet_code AS code, cach_id, subbasin, setup_name, gridcode FROM outlet_overrides),
usable_overrides AS (
    SELECT * FROM override_distinct WHERE code IN (SELECT code FROM override_distinct GROUP BY code HAVING count(*) = 1)
),
overridden AS (
    SELECT m.code, m.x, m.y,
        CASE WHEN o.code IS NOT NULL THEN o.cach_id ELSE m.cach_id END AS cach_id,
        CASE WHEN o.code IS NOT NULL THEN o.subbasin ELSE m.subbasin END AS subbasin,
        CASE WHEN o.code IS NOT NULL THEN o.setup_name ELSE m.setup_name END AS setup_name,
        CASE WHEN o.code IS NOT NULL THEN o.gridcode ELSE m.gridcode END AS gridcode,
        o.code IS NOT NULL AS overridden
    FROM outlet_matches m LEFT JOIN usable_overrides o ON m.code = o.code
),
placed AS (SELECT * FROM overridden WHERE subbasin IS NOT NULL),
located AS (
    SELECT r.code, r.name, r.pollutant_name, r.load, p.cach_id, p.subbasin, p.setup_name, p.gridcode
    FROM year_records r JOIN placed p ON r.code = p.code
)
"""

CATCHMENT_GEOMETRY = "WITH " + POLYGON_CTE + """
SELECT cach_id, subbasin, setup_name, gridcode,
    CASE WHEN valid THEN parts END AS parts, CASE WHEN valid THEN holes END AS holes,
    CASE WHEN valid THEN vertices END AS vertices,
    CASE WHEN valid THEN min_x END AS min_x, CASE WHEN valid THEN min_y END AS min_y,
    CASE WHEN valid THEN max_x END AS max_x, CASE WHEN valid THEN max_y END AS max_y,
    CASE WHEN valid THEN area END AS area, valid
FROM polygon_measures
"""

SETUP_AREA_SUMMARY = "WITH " + POLYGON_CTE + """
SELECT subbasin, setup_name, count(*) AS catchments, sum(area) / 1000000.0 AS area_km2, count(DISTINCT gridcode) AS channels
FROM polygon_measures WHERE valid GROUP BY subbasin, setup_name
"""

OUTLET_CATCHMENTS = "WITH " + OUTLET_MATCHES_CTE + "SELECT * FROM outlet_matches"

APPLY_OVERRIDES = "WITH " + OUTLET_MATCHES_CTE + "SELECT * FROM overridden"

OUTLET_ASSIGNMENT = "WITH " + OUTLET_MATCHES_CTE + """
SELECT DISTINCT code, cach_id, subbasin, setup_name, gridcode FROM placed
"""

LOCATED_LOADS = "WITH " + OUTLET_MATCHES_CTE + "SELECT * FROM located"

ATTACH_BASINS = LOCATED_LOADS

UNLOCATED_OUTLETS = "WITH " + OUTLET_MATCHES_CTE + """
SELECT code, count(*) AS records, count(DISTINCT (x, y)) AS locations
FROM year_records WHERE code NOT IN (SELECT code FROM placed) GROUP BY code
"""

# Every unplaced location against every edge; the nearest border wins, of equally near ones the lowest id.
OVERRIDE_SUGGESTIONS = "WITH " + OUTLET_MATCHES_CTE + """,
outside AS (
    SELECT code, x, y, count(*) AS records FROM year_records r
    WHERE code NOT IN (SELECT code FROM usable_overrides)
      AND NOT EXISTS (SELECT 1 FROM outlet_matches m WHERE m.code = r.code AND m.x = r.x AND m.y = r.y AND m.subbasin IS NOT NULL)
    GROUP BY code, x, y
),
along AS (
    SELECT o.*, e.cach_id, e.x1, e.y1, e.x2 - e.x1 AS dx, e.y2 - e.y1 AS dy,
        CASE WHEN e.x1 = e.x2 AND e.y1 = e.y2 THEN 0.0
             ELSE greatest(0.0, least(1.0, ((o.x - x1) * (x2 - x1) + (o.y - y1) * (y2 - y1))
                  / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) END AS t
    FROM outside o, edges e JOIN polygon_measures m ON e.cach_id = m.cach_id AND m.valid AND m.subbasin IS NOT NULL
),
distances AS (
    SELECT code, x, y, records, cach_id, min(sqrt((x - x1 - t * dx) ** 2 + (y - y1 - t * dy) ** 2)) AS distance_m
    FROM along GROUP BY ALL
),
ties AS (
    SELECT * FROM distances QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY code, x, y) + 0.001
)
SELECT t.code, t.x, t.y, t.cach_id, c.subbasin, c.setup_name, c.gridcode, t.distance_m, t.records
FROM (SELECT * FROM ties QUALIFY row_number() OVER (PARTITION BY code, x, y ORDER BY cach_id) = 1) t
JOIN catchments c ON t.cach_id = c.cach_id
"""

BORDER_OUTLETS = "WITH " + OUTLET_MATCHES_CTE + """
SELECT code, x, y, count(*) AS matches, list_sort(list(cach_id)) AS cach_ids
FROM outlet_matches WHERE cach_id IS NOT NULL GROUP BY code, x, y HAVING count(*) >= 2
"""

CATCHMENT_DISCHARGE_SUMMARY = "WITH " + OUTLET_MATCHES_CTE + """
SELECT cach_id, pollutant_name, count(DISTINCT code) AS outlets, count(*) AS records, sum(load) AS load
FROM located GROUP BY cach_id, pollutant_name
"""

SEGMENT_LOOKUP = """
SELECT s.id AS cach_id, s.kadastroid, s.wbriver_co, s.wlake_wb,
    count(*) OVER (PARTITION BY s.id) AS copies,
    s.id IN (SELECT cach_id FROM catchments) AS in_catchments
FROM river_segments s
"""
