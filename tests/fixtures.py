"""Small hand-made inputs with the awkward cases: repeated rows, one key with two rows,
namesakes, NULL amounts, unknown ids, exact-match near misses and NULL timestamps.
All names, places and events here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from starloom import schemas

CUSTOMER_LO = [(1, "Ann", "London", 100, 10), (2, "Bob", "London", None, 10), (3, "Cy", "London", 200, 20)]
# 2 is an exact copy of a London row; 4 is one key with two cities.
CUSTOMER_NY = [(2, "Bob", "London", None, 10), (4, "Di", "New York", 300, 20), (4, "Di", "Albany", 300, 20)]
SALESMAN_LO = [(10, "Kim", "London", 0.15), (30, "Lee", "London", 0.11)]
# 20 and 21 are namesakes in one city; 40 sells nothing.
SALESMAN_NY = [(20, "Max", "New York", 0.13), (21, "Max", "New York", 0.12), (40, "Noa", "New York", 0.10)]
# 5 has no amount; 6 an unknown salesman; 7 an unknown customer.
ORDERS = [(1, 100.10, "2019-01-05", 1, 10), (2, 50.25, "2019-01-06", 2, 10), (3, 10.00, "2019-02-01", 4, 20),
          (4, 5.50, "2019-02-02", 1, 21), (5, None, "2019-02-03", 1, 30), (6, 7.00, "2019-03-01", 1, 99),
          (7, 999.00, "2019-03-02", 9, 10)]


def retail_frames(spark: SparkSession):
    from pyspark.sql import functions as F
    orders = (spark.createDataFrame(ORDERS, "ord_no long, purch_amt double, d string, customer_id long, salesman_id long")
              .select("ord_no", "purch_amt", F.col("d").cast("date").alias("ord_date"), "customer_id", "salesman_id"))
    return (spark.createDataFrame(CUSTOMER_LO, schemas.CUSTOMER), spark.createDataFrame(CUSTOMER_NY, schemas.CUSTOMER),
            orders, spark.createDataFrame(SALESMAN_LO, schemas.SALESMAN),
            spark.createDataFrame(SALESMAN_NY, schemas.SALESMAN))


CATALOG = [  # dir, song_id, title, artist_id, artist_name, artist_location, year, duration
    ("A/A/A", "SO1", "One", "AR1", "Ay", "Oslo", 2001, 200.5),
    ("A/A/A", "SO1", "One", "AR1", "Ay", "Oslo", 2001, 200.5),
    ("A/B/C", "SO2", "Two", "AR1", "Ay", "", 0, 180.25),
]
LOG = [  # ts, page, userId, level, artist, song, length
    (1609459200000, "NextSong", "7", "free", "Ay", "One", 200.5),
    (1609459200000, "NextSong", "7", "free", "Ay", "One", 200.5),
    (1609459200500, "NextSong", "7", "paid", "Ay", "Two", 180.25),
    (1546214400000, "NextSong", "", "free", "Ay", "One", 200.6),
    (None, "NextSong", "8", "free", "Ay", "One", 200.5),
    (1672531200000, "Home", "9", "free", None, None, None),
]


def catalog_frame(spark: SparkSession):
    rows = [(sid, 1, title, aid, name, loc, None, None, year, dur, f"song-data/{d}/TR{sid}.json")
            for d, sid, title, aid, name, loc, year, dur in CATALOG]
    schema = T.StructType(schemas.SONG_RECORD.fields + [T.StructField("file_path", T.StringType())])
    return spark.createDataFrame(rows, schema)


def log_frame(spark: SparkSession, rows=LOG):
    full = [(ts, uid, 1, i, page, "Logged In", "PUT", 200, level, f"F{uid}", f"L{uid}", "F", "Town",
             None, "Agent", artist, song, length, "log-data/2021-01-01-events.json")
            for i, (ts, page, uid, level, artist, song, length) in enumerate(rows)]
    schema = T.StructType(schemas.LOG_EVENT.fields + [T.StructField("file_path", T.StringType())])
    return spark.createDataFrame(full, schema)
