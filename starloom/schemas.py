"""Declared schemas of the raw inputs and of the stored outputs.

Declaring a schema on read skips Spark's inference pass over the data (a full extra scan of
every JSON or CSV file), and declaring it on read-back keeps partitioned outputs in their
original column order and types.
"""

from pyspark.sql import types as T

STR, LONG, INT, DOUBLE, DATE = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType()


def schema_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A schema of nullable fields, in order."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs -----------------------------------------------------------------------------------

SONG_RECORD = schema_of(
    ("song_id", STR), ("num_songs", LONG), ("title", STR), ("artist_id", STR),
    ("artist_name", STR), ("artist_location", STR), ("artist_latitude", DOUBLE),
    ("artist_longitude", DOUBLE), ("year", LONG), ("duration", DOUBLE),
)

LOG_EVENT = schema_of(
    ("ts", LONG), ("userId", STR), ("sessionId", LONG), ("itemInSession", LONG),
    ("page", STR), ("auth", STR), ("method", STR), ("status", LONG), ("level", STR),
    ("firstName", STR), ("lastName", STR), ("gender", STR), ("location", STR),
    ("registration", DOUBLE), ("userAgent", STR), ("artist", STR), ("song", STR),
    ("length", DOUBLE),
)

CUSTOMER = schema_of(
    ("customer_id", LONG), ("cust_name", STR), ("city", STR), ("grade", LONG),
    ("salesman_id", LONG),
)

SALESMAN = schema_of(("salesman_id", LONG), ("name", STR), ("city", STR), ("commission", DOUBLE))

ORDER = schema_of(
    ("ord_no", LONG), ("purch_amt", DOUBLE), ("ord_date", DATE), ("customer_id", LONG),
    ("salesman_id", LONG),
)

# Star-schema outputs --------------------------------------------------------------------------

SONGS = schema_of(("song_id", STR), ("title", STR), ("artist_id", STR), ("year", LONG),
                ("duration", DOUBLE))
ARTISTS = schema_of(("artist_id", STR), ("name", STR), ("location", STR), ("latitude", DOUBLE),
                  ("longitude", DOUBLE))
USERS = schema_of(("user_id", STR), ("first_name", STR), ("last_name", STR), ("gender", STR),
                ("level", STR))
TIME = schema_of(("ts", LONG), ("start_time", STR), ("year", INT), ("month", INT), ("week", INT),
               ("weekday", INT), ("day", INT), ("hour", INT))
SONGPLAYS = schema_of(("ts", LONG), ("year", INT), ("month", INT), ("user_id", STR), ("level", STR),
                    ("song_id", STR), ("artist_id", STR), ("session_id", LONG),
                    ("artist_location", STR), ("user_agent", STR))

CURRENT_USERS = schema_of(("user_id", STR), ("first_name", STR), ("last_name", STR), ("gender", STR),
                          ("level", STR), ("last_ts", LONG))

# Retail summaries -----------------------------------------------------------------------------

MATCHED_SUMMARY = schema_of(("name", STR), ("city", STR), ("total_purch_amt", T.DecimalType(10, 2)))
OUTER_SUMMARY = schema_of(("name", STR), ("city", STR), ("tot_purch_amt", DOUBLE))


def ddl(schema: T.StructType) -> str:
    """The schema as a column list for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
