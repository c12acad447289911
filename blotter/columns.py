"""Names and defaults of the complaint export.

The complaint export has 24 columns, all text except the id. Every job in the
package takes its column names, code lists, bounds and placeholders from here
unless the caller passes others.
"""

from __future__ import annotations

ID = "CMPLNT_NUM"

# The 24 columns of the complaint export, in source order.
COMPLAINT_COLUMNS = [
    "CMPLNT_NUM", "CMPLNT_FR_DT", "CMPLNT_FR_TM", "CMPLNT_TO_DT", "CMPLNT_TO_TM",
    "RPT_DT", "KY_CD", "OFNS_DESC", "PD_CD", "PD_DESC", "CRM_ATPT_CPTD_CD",
    "LAW_CAT_CD", "JURIS_DESC", "BORO_NM", "ADDR_PCT_CD", "LOC_OF_OCCUR_DESC",
    "PREM_TYP_DESC", "PARKS_NM", "HADEVELOPT", "X_COORD_CD", "Y_COORD_CD",
    "Latitude", "Longitude", "Lat_Lon",
]

# Every column but the id: the cells that are tagged and validated.
CELL_COLUMNS = COMPLAINT_COLUMNS[1:]

START_DATE, START_TIME = "CMPLNT_FR_DT", "CMPLNT_FR_TM"
END_DATE, END_TIME = "CMPLNT_TO_DT", "CMPLNT_TO_TM"
REPORT_DATE = "RPT_DT"
CODE, LABEL = "KY_CD", "OFNS_DESC"
BOROUGH = "BORO_NM"
PRECINCT = "ADDR_PCT_CD"
PREMISES = "PREM_TYP_DESC"
LATITUDE, LONGITUDE, POINT = "Latitude", "Longitude", "Lat_Lon"

DATE_COLUMNS = [START_DATE, END_DATE, REPORT_DATE]
TIME_COLUMNS = [START_TIME, END_TIME]
INT_COLUMNS = ["KY_CD", "PD_CD", "ADDR_PCT_CD", "X_COORD_CD", "Y_COORD_CD"]
FLOAT_COLUMNS = [LATITUDE, LONGITUDE]

# The sixteen descriptive and location columns whose raw values are profiled.
PROFILED_COLUMNS = [
    "OFNS_DESC", "PD_DESC", "CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "JURIS_DESC",
    "BORO_NM", "ADDR_PCT_CD", "LOC_OF_OCCUR_DESC", "PREM_TYP_DESC", "PARKS_NM",
    "HADEVELOPT", "X_COORD_CD", "Y_COORD_CD", "Latitude", "Longitude", "Lat_Lon",
]

# The four numeric location columns.
NUMERIC_LOCATION_COLUMNS = ["X_COORD_CD", "Y_COORD_CD", "Latitude", "Longitude"]

# Years of the reporting window; dates outside it are not trusted.
YEARS = (2006, 2015)

# The nine major offence codes mapped by location.
MAJOR_CODES = [341, 578, 344, 351, 109, 235, 361, 105, 107]

# Offence labels counted by default by the label audit.
AUDITED_LABELS = ["LOW VALUE THEFT", "SERIOUS ASSAULT", "ATTEMPTED MURDER"]

# Inclusive validity bounds of the city: state-plane feet and WGS 84 degrees.
COORDINATE_BOUNDS = {
    "X_COORD_CD": (938384, 1055351),
    "Y_COORD_CD": (144255, 262189),
    "Latitude": (40.562581, 40.886257),
    "Longitude": (-74.165235, -73.743575),
}

# Placeholders written in place of blank cells, per column.
DATE_PLACEHOLDER = "00/00/0000"
TIME_PLACEHOLDER = "99:99:99"
CODE_PLACEHOLDER = "AAA"
TEXT_PLACEHOLDER = "RECORD EMPTY"
NUMBER_PLACEHOLDER = "999999"
POINT_PLACEHOLDER = "(999999,999999)"

PLACEHOLDERS = {
    "CMPLNT_FR_DT": DATE_PLACEHOLDER,
    "CMPLNT_FR_TM": TIME_PLACEHOLDER,
    "CMPLNT_TO_DT": DATE_PLACEHOLDER,
    "CMPLNT_TO_TM": TIME_PLACEHOLDER,
    "RPT_DT": DATE_PLACEHOLDER,
    "KY_CD": CODE_PLACEHOLDER,
    "PD_CD": CODE_PLACEHOLDER,
    "X_COORD_CD": NUMBER_PLACEHOLDER,
    "Y_COORD_CD": NUMBER_PLACEHOLDER,
    "Latitude": NUMBER_PLACEHOLDER,
    "Longitude": NUMBER_PLACEHOLDER,
    "Lat_Lon": POINT_PLACEHOLDER,
}
for _c in CELL_COLUMNS:
    PLACEHOLDERS.setdefault(_c, TEXT_PLACEHOLDER)

# Human-readable meaning of each validated column.
SEMANTIC_LABELS = {
    "CMPLNT_FR_DT": "day the incident began",
    "CMPLNT_FR_TM": "clock time the incident began",
    "CMPLNT_TO_DT": "day the incident was over",
    "CMPLNT_TO_TM": "clock time the incident was over",
    "RPT_DT": "day the police were told",
    "KY_CD": "three-digit offence group",
    "OFNS_DESC": "name of the offence group",
    "PD_CD": "three-digit detailed offence",
    "PD_DESC": "name of the detailed offence",
    "CRM_ATPT_CPTD_CD": "whether the act succeeded or was only tried",
    "LAW_CAT_CD": "how serious the law rates the offence",
    "JURIS_DESC": "agency in charge",
    "BORO_NM": "borough of the incident",
    "ADDR_PCT_CD": "police precinct of the incident",
    "LOC_OF_OCCUR_DESC": "position relative to the building",
    "PREM_TYP_DESC": "kind of place",
    "PARKS_NM": "park, square or playground",
    "HADEVELOPT": "public housing estate",
    "X_COORD_CD": "east-west position in feet",
    "Y_COORD_CD": "north-south position in feet",
    "Latitude": "degrees north",
    "Longitude": "degrees east",
    "Lat_Lon": "degrees north and east as one text",
}

# The multi-character field delimiter of the re-delimited export.
EXPORT_DELIMITER = "_-^-^-^-_"

# Boroughs named in the outside street-count estimates.
BOROUGHS = ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island"]

# Month columns of the wide unemployment sheet, January first.
MONTH_COLUMNS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                 "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
