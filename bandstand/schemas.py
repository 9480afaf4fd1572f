"""Declared schemas of the raw inputs and of the star and mart tables.

Reading with a declared schema avoids a schema-inference job per read and pins the types the
rest of the code relies on.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(spec: str) -> StructType:
    types = {"string": StringType(), "long": LongType(), "double": DoubleType(), "int": IntegerType()}
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# One JSON record of a song file.
SONG_RECORD = _struct(
    "num_songs long, artist_id string, artist_latitude double, artist_location string, "
    "artist_longitude double, artist_name string, duration double, song_id string, "
    "title string, year long"
)

# One JSON record of the event log. userId arrives as text ('' for a visitor who is not
# logged in), so it is read as a string and cast later.
LOG_RECORD = _struct(
    "artist string, auth string, firstName string, gender string, itemInSession long, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId long, song string, status long, ts long, "
    "userAgent string, userId string"
)

# Header names of the delimited event export, in file order. Every field is text.
EVENT_CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]
EVENT_CSV = StructType([StructField(n, StringType(), True) for n in EVENT_CSV_FIELDS])

# Positions of the event extract's fields in the delimited export: 0, 2-8, 12, 13 and 16.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]
EXTRACT_FIELDS = [EVENT_CSV_FIELDS[i] for i in EXTRACT_POSITIONS]

# City demographics text, header names in snake case.
DEMOGRAPHICS_FIELDS = [
    "city", "state", "median_age", "male_population", "female_population",
    "total_population", "number_of_veterans", "foreign_born", "average_household_size",
    "state_code", "race", "count",
]
DEMOGRAPHICS_CSV = StructType([StructField(n, StringType(), True) for n in DEMOGRAPHICS_FIELDS])

AIRPORT_FIELDS = [
    "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
    "municipality", "gps_code", "iata_code", "local_code", "coordinates",
]
AIRPORT_CSV = StructType([StructField(n, StringType(), True) for n in AIRPORT_FIELDS])

# Typed event columns of the staging table, in record order.
STAGED_EVENT_COLUMNS = [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
    ("itemInSession", "int"), ("lastName", "string"), ("length", "double"), ("level", "string"),
    ("location", "string"), ("method", "string"), ("page", "string"),
    ("registration", "double"), ("sessionId", "bigint"), ("song", "string"),
    ("status", "int"), ("ts", "bigint"), ("userAgent", "string"), ("userId", "int"),
]

SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
