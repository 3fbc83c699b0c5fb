"""Default parameters of the welfare analysis.

The values below are the analysis defaults of the household budget survey
method this library implements.  The parameter tables (group rules, excluded
codes, line offsets) are normally read from data; the lists here are the same
values for callers that have no such tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# State analysed by default (Pernambuco).
DEFAULT_REGION = 26
# Real spending = nominal spending divided by this deflator.
DEFLATOR = 0.94
# Scale that turns a median absolute deviation into a normal-consistent sigma.
MAD_SCALE = 1.4826
# Households further than this many sigmas from the median are trimmed.
MAD_CUTOFF = 3.0
# Quantile of kept households' real spending that sets the poverty line.
POVERTY_QUANTILE = 0.35
# Band of thresholds around the line: from 80% to 120%, eleven points.
BAND_LOW = 0.8
BAND_HIGH = 1.2
BAND_POINTS = 11
# Kernel density grid: points, and how many bandwidths it reaches past the data.
DENSITY_POINTS = 200
DENSITY_CUT = 3.0
# Percentile markers around the poverty line, P15 to P55.
PERCENTILE_MARKERS = (15, 20, 25, 30, 35, 40, 45, 50, 55)
# A record arriving more than this many days after collection is late.
LATE_AFTER_DAYS = 30
# Group of codes that no rule matches, and of null codes.
CATCH_ALL_GROUP = "Outras Despesas"
# An item code's consumption group is given by code div this number.
PREFIX_DIVISOR = 100000

# Relative shifts of the poverty line, in display order.
DEFAULT_LINE_OFFSETS = (0.10, 0.05, 0.0, -0.05, -0.10)

# Group rules: (first prefix, last prefix, group label), both ends inclusive.
DEFAULT_GROUP_RULES = (
    (11, 12, "Alimentação"),
    (21, 23, "Habitação"),
    (31, 33, "Habitação"),
    (41, 44, "Vestuário"),
    (51, 51, "Transporte"),
    (61, 63, "Saúde e Cuidados Pessoais"),
    (71, 71, "Despesas Pessoais"),
    (72, 72, "Educação, Lazer e Cultura"),
    (81, 81, "Educação, Lazer e Cultura"),
    (91, 91, "Outras Despesas"),
)

# Item codes left out of the refined basket (48 codes, ascending).
DEFAULT_EXCLUDED_CODES = (
    1201001, 1201003, 1201007, 1201009, 1201048, 1201061,
    2103005, 2103039, 2103040, 2103042, 2103048, 2103049, 2103055,
    3101002, 3101003, 3101015, 3101016, 3101017, 3102007, 3102009, 3102010,
    3201001, 3201002, 3201006, 3201013, 3201021, 3201050, 3202001, 3202003, 3202028,
    3301022,
    4301002, 4301004,
    5101010, 5102004, 5102010, 5102011, 5102037, 5102051, 5102053,
    6202004,
    7101034, 7101036,
    7201010, 7201019, 7201063, 7201090, 7201095,
)

# Upload CSV header names and the record columns they bind to.
UPLOAD_COLUMNS = (
    ("domicilio", "household_id"),
    ("uf", "region"),
    ("cod_subitem", "item_code"),
    ("subitem", "item_name"),
    ("gasto", "amount"),
)

RAW = "raw"
REFINED = "refined"
BASKETS = (RAW, REFINED)


@dataclass(frozen=True)
class AnalysisConfig:
    """Parameters of one welfare analysis run.

    ``region`` selects one state; ``None`` analyses every state on its own in
    one job (each state keeps its own bounds, line and kept set).
    """

    region: int | None = DEFAULT_REGION
    deflator: float = DEFLATOR
    mad_scale: float = MAD_SCALE
    mad_cutoff: float = MAD_CUTOFF
    poverty_quantile: float = POVERTY_QUANTILE
    band_low: float = BAND_LOW
    band_high: float = BAND_HIGH
    band_points: int = BAND_POINTS
    density_points: int = DENSITY_POINTS
    density_cut: float = DENSITY_CUT
    percentile_markers: tuple[int, ...] = field(default=PERCENTILE_MARKERS)
