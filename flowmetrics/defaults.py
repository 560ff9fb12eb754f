"""Domain constants shared by the operators and jobs."""

from datetime import date

# A vehicle id made of exactly 17 spaces marks a scan without a readable id.
PLACEHOLDER_VIN = " " * 17

# Columns of the raw passages table, in table order.
PASSAGE_COLUMNS = (
    "site_code", "genr_door", "faml_grp_labl", "vin",
    "pass_date", "load_ts", "year", "month", "day",
)

# Landing partition columns of the raw passages (taken from load_ts).
LOAD_PARTITION_COLUMNS = ("year", "month", "day")

# Columns kept by whole-table cleaning, in order.
CLEAN_COLUMNS = ("site_code", "genr_door", "faml_grp_labl", "vin", "pass_date")

# Columns of the standard layer written by the ingestion job, before the day.
STANDARD_COLUMNS = ("site_code", "faml_grp_labl", "vin", "pass_date")

# Grouping keys of the published daily KPI.
KPI_KEYS = ("site_code", "faml_grp_labl", "smon_date")

# The assembly (final monitoring) gate, where vehicles are counted.
ASSEMBLY_GATE = "GMON"

# The gates in the order a vehicle passes them; the last one is shipping.
LINE_GATES = ("GFER", "GPEI", "GMON", "GQUA", "GEXP")
SHIPPING_GATE = "GEXP"

# Default perimeter of the ingestion job: one site, the assembly gate, one week.
DEFAULT_SITES = ("KA",)
DEFAULT_START = date(2025, 9, 15)
DEFAULT_END = date(2025, 9, 22)

# Whole passage span used by the KPI publication, merge and archive jobs.
SPAN_START = date(2025, 9, 1)
SPAN_END = date(2025, 12, 1)

# Partner brands that drop files in the landing directories.
PARTNER_BRANDS = ("altavia", "brenna", "corvalis", "delmora", "estrane")

# Default pseudonymisation key (deployments pass their own secret).
DEFAULT_HASH_KEY = "k"

# Number of files the standard layer is written as, unless a job asks otherwise.
STANDARD_LAYER_FILES = 2

# Name of the KPI table and of its CSV hand-off file.
KPI_TABLE = "kpi_vin_daily"


def brand_patterns(brands=PARTNER_BRANDS):
    """One file-name regex per partner brand: <brand>_<yyyyMMdd>.csv."""
    return [f"{b}_[0-9]{{8}}[.]csv" for b in brands]
