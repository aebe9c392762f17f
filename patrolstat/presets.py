"""Default vocabularies, lookup tables and boxes.

Every operator takes these as parameters; the values here are the defaults
that reproduce the analysis conventions of the incident project.
"""

from __future__ import annotations

# Columns of the raw export that a typed read insists on.
REQUIRED_RAW_COLUMNS = (
    "id", "case_number", "date", "primary_type", "arrest", "domestic",
    "beat", "district", "year", "latitude", "longitude",
)

# Other headers under which exports deliver a column, the preferred one first.
COLUMN_ALIASES = {
    "latitude": ("lat",),
    "longitude": ("lon", "long"),
    "primary_type": ("primarytype",),
    "arrest": ("arrested",),
    "community_area": ("communityarea",),
    "district": ("district_num",),
    "beat": ("beat_num",),
}

# Names of the area key in published boundary files, by layer, and what else the name of a key may contain.
BOUNDARY_KEYS = {
    "district": ("dist_num",),
    "ward": ("ward",),
    "community": ("area_numbe", "area_num_1"),
    "beat": ("beat_num",),
}
BOUNDARY_KEY_PARTS = ("district", "ward", "community_area", "beat", "id", "num", "dist", "area")

# Library preset for location groups: the description is trimmed and
# upper-cased, then looked up here (32 entries, 11 groups); misses are "Other".
LOCATION_GROUP_LIBRARY = {
    "STREET": "Street / Alley",
    "ALLEY": "Street / Alley",
    "SIDEWALK": "Street / Alley",
    "RESIDENCE": "Residential",
    "APARTMENT": "Residential",
    "HOUSE": "Residential",
    "RESIDENCE-GARAGE": "Residential",
    "DRIVEWAY - RESIDENTIAL": "Residential",
    "VEHICLE NON-COMMERCIAL": "Vehicle",
    "AUTO": "Vehicle",
    "TAXICAB": "Vehicle",
    "COMMERCIAL / BUSINESS OFFICE": "Commercial",
    "SMALL RETAIL STORE": "Commercial",
    "DEPARTMENT STORE": "Commercial",
    "GAS STATION": "Commercial",
    "RESTAURANT": "Commercial",
    "GROCERY FOOD STORE": "Commercial",
    "BANK": "Financial / Government",
    "CURRENCY EXCHANGE": "Financial / Government",
    "GOVERNMENT BUILDING/PROPERTY": "Financial / Government",
    "SCHOOL, PUBLIC, BUILDING": "School / University",
    "SCHOOL, PUBLIC, GROUNDS": "School / University",
    "UNIVERSITY - GROUNDS": "School / University",
    "CTA PLATFORM": "Transit",
    "CTA TRAIN": "Transit",
    "CTA BUS": "Transit",
    "PARKING LOT/GARAGE(NON.RESID.)": "Parking",
    "PARK PROPERTY": "Park / Open Space",
    "FOREST PRESERVE": "Park / Open Space",
    "BAR OR TAVERN": "Entertainment",
    "ATHLETIC CLUB": "Entertainment",
    "HOTEL/MOTEL": "Hotel",
}

# Script preset for location groups: exact, case-sensitive lookup
# (28 entries); misses are "Other".
LOCATION_GROUP_SCRIPT = {
    "STREET": "Street/Alley",
    "SIDEWALK": "Street/Alley",
    "ALLEY": "Street/Alley",
    "RESIDENCE": "Residential",
    "APARTMENT": "Residential",
    "HOUSE": "Residential",
    "RESIDENCE-GARAGE": "Residential",
    "CHA APARTMENT": "Residential",
    "VEHICLE NON-COMMERCIAL": "Vehicle",
    "AUTO": "Vehicle",
    "VEHICLE-COMMERCIAL": "Vehicle",
    "TAXICAB": "Vehicle",
    "RETAIL STORE": "Commercial",
    "DEPARTMENT STORE": "Commercial",
    "GROCERY FOOD STORE": "Commercial",
    "CONVENIENCE STORE": "Commercial",
    "RESTAURANT": "Commercial",
    "BAR OR TAVERN": "Entertainment",
    "HOTEL/MOTEL": "Entertainment",
    "PARK PROPERTY": "Outdoor/Park",
    "FOREST PRESERVE": "Outdoor/Park",
    "SCHOOL, PUBLIC, BUILDING": "School",
    "SCHOOL, PUBLIC, GROUNDS": "School",
    "SCHOOL, PRIVATE, BUILDING": "School",
    "CTA TRAIN": "Transit",
    "CTA BUS": "Transit",
    "CTA PLATFORM": "Transit",
    "OTHER": "Other",
}

# Location categories: ordered, unanchored patterns tested against the
# lower-cased description; the first match wins.
LOCATION_CATEGORY_RULES = (
    (r"street|alley|sidewalk|roadway|driveway|highway", "STREET / ROAD"),
    (r"residence|house|apartment|condo|home|dwelling", "RESIDENCE"),
    (r"school|college|university|campus", "SCHOOL / UNIVERSITY"),
    (r"park|playground|forest|beach", "PARK / OUTDOOR"),
    (r"gas station|fuel", "GAS STATION"),
    (r"store|shop|retail|market|grocery|mall|boutique", "RETAIL / STORE"),
    (r"restaurant|diner|cafe|eatery|tavern|bar|lounge|club", "RESTAURANT / BAR"),
    (r"bank|atm|financial", "BANK / ATM"),
    (r"vehicle|car|auto|cab|taxi|bus|train|transit", "VEHICLE / TRANSIT"),
    (r"hospital|clinic|medical|health", "HOSPITAL / MEDICAL"),
    (r"hotel|motel|hostel", "HOTEL / MOTEL"),
    (r"office|workplace|business|commercial", "OFFICE / BUSINESS"),
    (r"warehouse|factory|industrial", "WAREHOUSE / INDUSTRIAL"),
    (r"construction|vacant lot|abandoned", "VACANT / CONSTRUCTION"),
    (r"airport|train station|platform", "TRANSPORT HUB"),
    (r"church|temple|mosque|religious", "RELIGIOUS INSTITUTION"),
    (r"library|government|city hall|court", "GOVERNMENT / LIBRARY"),
    (r"parking|garage|lot", "PARKING"),
    (r"sports|stadium|arena|gym|field", "SPORTS VENUE"),
    (r"liquor", "LIQUOR STORE"),
    (r"laundry|cleaners", "LAUNDRY"),
    (r"convenience store|drug store|pharmacy", "CONVENIENCE / PHARMACY"),
    (r"jail|prison|police|detention", "JAIL / POLICE"),
    (r"lake|river|water", "WATERFRONT"),
)

# Severity tier by incident type, 1 (minor) to 5 (violent); others are 2.
SEVERITY_TIER = {
    "HOMICIDE": 5, "CRIMINAL SEXUAL ASSAULT": 5,
    "KIDNAPPING": 5, "HUMAN TRAFFICKING": 5,
    "ROBBERY": 4, "BATTERY": 4,
    "WEAPONS VIOLATION": 4, "ARSON": 4,
    "OFFENSE INVOLVING CHILDREN": 4, "SEX OFFENSE": 4,
    "ASSAULT": 3, "BURGLARY": 3,
    "MOTOR VEHICLE THEFT": 3, "STALKING": 3,
    "INTIMIDATION": 3, "THEFT": 2,
    "CRIMINAL DAMAGE": 2, "NARCOTICS": 2,
    "FRAUD": 2, "DECEPTIVE PRACTICE": 2,
    "GAMBLING": 1, "CRIMINAL TRESPASS": 1,
    "LIQUOR LAW VIOLATION": 1, "PROSTITUTION": 1,
    "PUBLIC PEACE VIOLATION": 1,
}
SEVERITY_TIER_DEFAULT = 2

# Severity rank by FBI offence code, 1 (most serious) to 25; others are 10.
SEVERITY_RANK = {
    "01A": 1, "01B": 2, "02": 3, "03": 4, "04A": 5, "04B": 6, "05": 7,
    "06": 8, "07": 9, "08A": 10, "08B": 11, "09": 12, "10": 13,
    "11": 14, "12": 15, "13": 16, "14": 17, "15": 18, "16": 19,
    "17": 20, "18": 21, "19": 22, "20": 23, "24": 24, "26": 25,
}
SEVERITY_RANK_DEFAULT = 10

# Incident types of the violent map layer, as the map code spells them.
VIOLENT_TYPES = ("ASSAULT", "BATTERY", "ROBBERY", "HOMICIDE", "CRIM SEXUAL ASSAULT")

# Hours counted as night.
NIGHT_HOURS = (22, 23, 0, 1, 2, 3)

# Boxes as (lat_min, lat_max, lon_min, lon_max).
CLEANER_BOX = (41.60, 42.05, -87.95, -87.50)   # closed; NULL coordinates kept
MAP_BOX = (41.6, 42.1, -88.0, -87.3)           # open; NULL coordinates dropped
DENSITY_BOX = (41.64, 42.02, -87.86, -87.51)   # open; NULL coordinates dropped

# Boundary layers and the incident column each one keys.
LAYER_COLUMNS = {
    "district": "district",
    "ward": "ward",
    "community": "community_area",
    "beat": "beat",
}

SEASONS = ("Winter", "Spring", "Summer", "Fall")
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
