"""Domain rules and default parameters of the point-source impact study.

All rule values live here so that jobs take them as parameters instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven pollutants the study reports on, as named in the discharge register.
STUDIED_POLLUTANTS = (
    "BDS7",
    "Amonio azotas (NH4-N)",
    "Bendrasis azotas",
    "Bendrasis fosforas",
    "Fosfatinis fosforas (PO4-P)",
    "Nitratinis azotas (NO3-N)",
    "Nitritinis azotas (NO2-N)",
)

# Ion names used in the register, the element-basis pollutant each stands for, and the
# factor (numerator / denominator, atomic over molecular mass) that converts an ion
# concentration to nitrogen or phosphorus mass.
ION_ALIASES = (
    ("Amonis (NH4)", "Amonio azotas (NH4-N)", 14.0, 18.0),
    ("Nitratai (NO3)", "Nitratinis azotas (NO3-N)", 14.0, 62.0),
    ("Nitritai (NO2)", "Nitritinis azotas (NO2-N)", 14.0, 46.0),
    ("Fosfatai (PO4)", "Fosfatinis fosforas (PO4-P)", 31.0, 95.0),
)

# The eight channel measures read from the model output: mean flow (m3/s) and seven loads (kg/year).
CHANNEL_MEASURES = (
    "flo_out",
    "sedp_out",
    "solp_out",
    "orgn_out",
    "nh3_out",
    "no3_out",
    "no2_out",
    "cbod_out",
)

# Loads shown in long form: the seven measured loads, then the four derived ones.
LONG_VARIABLES = (
    "sedp_out",
    "solp_out",
    "orgn_out",
    "nh3_out",
    "no3_out",
    "no2_out",
    "cbod_out",
    "ntot_out",
    "ptot_out",
    "bod7_out",
    "nh4_out",
)

# Model variables that stand for a register pollutant; the other variables have no counterpart.
MODEL_VARIABLE_POLLUTANTS = (
    ("solp_out", "Fosfatinis fosforas (PO4-P)"),
    ("no3_out", "Nitratinis azotas (NO3-N)"),
    ("nh4_out", "Amonio azotas (NH4-N)"),
    ("no2_out", "Nitritinis azotas (NO2-N)"),
    ("ntot_out", "Bendrasis azotas"),
    ("ptot_out", "Bendrasis fosforas"),
    ("bod7_out", "BDS7"),
)

# Model-side factors: BOD7 from carbonaceous oxygen demand, ammonium from ammonia.
BOD7_FACTOR = 1.2
NH4_FACTOR = 1.287

# Seconds in a 365-day year, used to turn kg/year and m3/s into mg/L.
SECONDS_PER_YEAR = 31536000.0

# Register volume (thousand m3) times concentration is divided by this to give the load.
LOAD_DIVISOR = 1000.0

# Presentation headers of the exported report, in column order.
REPORT_LABELS = (
    "Išleistuvo kodas",
    "Ūkio subjekto pavadinimas",
    "Teršalo pavadinimas",
    "Teršalo kiekis išleidžiamose nuotekose, kg/metus",
    "cach_id",
    "Subbasin",
    "Setup_name",
    "GRIDCODE",
    "Teršalo kiekis SWAT kg/metus",
    "Nuotėkų šaltinių dalis (%)",
    "Kadastro kodas",
    "VT kodas (upė)",
    "VT kodas (ežeras)",
)

# Working names of the report columns, in the same order as REPORT_LABELS.
REPORT_COLUMNS = (
    "code",
    "name",
    "pollutant_name",
    "load",
    "cach_id",
    "subbasin",
    "setup_name",
    "gridcode",
    "load_kg_y",
    "prc",
    "kadastroid",
    "wbriver_co",
    "wlake_wb",
)

# Source headers of a register CSV file and the working name each is given.
REGISTER_CSV_HEADERS = (
    ("Išleistuvo kodas", "outlet_code"),
    ("Ūkio subjekto pavadinimas", "operator_name"),
    ("Išleistuvo koordinatės (LKS'94)", "coordinates"),
    ("Nuotekų kiekis, tūkst. m3", "wastewater_volume"),
    ("Laikotarpis", "period"),
    ("Teršalo pavadinimas", "pollutant_name"),
    # This header holds a no-break space (U+00A0) followed by an ordinary space.
    ("Vid. metinė (laikotarpio)\u00a0 koncentracija išleidžiamose nuotekose", "avg_concentration"),
)

# Root folder of the model setups as recorded in model output paths; a setup's file is
# {root}{subbasin}/{setup_name}/{scenario}/channel_sd_{variant}.txt
MODEL_ROOT = "/data/lt_setups/Watersheds/"
MODEL_FILE_TEMPLATE = "{root}{subbasin}/{setup_name}/{scenario}/channel_sd_{variant}.txt"

DEFAULT_YEAR = 2023
DEFAULT_SCENARIO = "v_dec_tbl_PAIC9"
BASE_SCENARIO = "v_base_tbl_REF0"
DEFAULT_VARIANT = "yr"
ANNUAL_AVERAGE_VARIANT = "aa"

# Setups whose missing model files are expected and not reported.
IGNORED_MISSING_PATTERN = "Prieglius"

# Planar coordinate system of outlets and catchments (LKS 1994 / Lithuania TM, metres).
SRID = 3346

# Limits under which a join side is broadcast: its row count and its measured size in bytes.
# Above either limit the planner shuffles both sides instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Buckets of the tables streaming jobs maintain; a micro-batch rewrites only the buckets it
# touches. Fixed for the life of a table.
STREAM_BUCKETS = 64


@dataclass(frozen=True)
class StudyRules:
    """Rules that decide the study's numbers; the defaults reproduce the study as published.

    - `load_divisor`: register volume (thousand m3) times concentration is divided by this.
    - `proration`: `longest_period` scales a record by its period over the longest kept period
      of its register year; `calendar_year` by its period over the days of that year; `none`
      keeps the unscaled load.
    - `match`: `code` joins records to every placement of their outlet code, so an outlet at two
      locations or on a shared border multiplies its records; `code_and_location` joins on the
      code and the record's own location and keeps the placement with the lowest catchment id.
    - `nh4_factor`, `bod7_factor`: model-side factors for ammonium and BOD7.
    """

    load_divisor: float = LOAD_DIVISOR
    proration: str = "longest_period"
    match: str = "code"
    nh4_factor: float = NH4_FACTOR
    bod7_factor: float = BOD7_FACTOR

    def __post_init__(self) -> None:
        if self.proration not in PRORATION_MODES:
            raise ValueError(f"proration must be one of {PRORATION_MODES}, not {self.proration!r}")
        if self.match not in MATCH_MODES:
            raise ValueError(f"match must be one of {MATCH_MODES}, not {self.match!r}")


PRORATION_MODES = ("longest_period", "calendar_year", "none")
MATCH_MODES = ("code", "code_and_location")
STUDY_RULES = StudyRules()
