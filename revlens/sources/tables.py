"""Fixed schemas of the delivered inputs and readers for them.

The exports arrive as JSON lines (or as Parquet copies of them) in which every
field is text. Reading with an explicit schema avoids a pass over the data for
inference and keeps a job stable when a field is missing from a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Column lists of the exports, in delivery order.
REVIEW_FIELDS = ("review_id", "user_id", "business_id", "user_loc", "stars", "date",
                 "text", "useful", "funny", "cool")
BUSINESS_FIELDS = ("business_id", "name", "address", "city", "state", "postal_code",
                   "latitude", "longitude", "stars", "review_count", "is_open",
                   "attributes", "categories", "hours")
USER_FIELDS = ("user_id", "name", "review_count", "member_since", "friends", "useful",
               "funny", "cool", "fans", "elite", "average_stars", "compliment_hot",
               "compliment_more", "compliment_profile", "compliment_cute",
               "compliment_list", "compliment_note", "compliment_plain",
               "compliment_cool", "compliment_funny", "compliment_writer",
               "compliment_photos")
CHECKIN_FIELDS = ("business_id", "date")

REVIEW_SCHEMA = _strings(*REVIEW_FIELDS)
BUSINESS_SCHEMA = _strings(*BUSINESS_FIELDS)
USER_SCHEMA = _strings(*USER_FIELDS)
CHECKIN_SCHEMA = _strings(*CHECKIN_FIELDS)

BUSINESS_UPDATE_SCHEMA = T.StructType(
    [T.StructField("business_id", T.StringType(), True),
     T.StructField("loaded_at", T.TimestampType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in BUSINESS_FIELDS[1:]])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

VIEW_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("business_id", T.StringType(), True),
])

TRENDING_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
])

SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "businesses": BUSINESS_SCHEMA,
    "users": USER_SCHEMA,
    "checkins": CHECKIN_SCHEMA,
    "business_updates": BUSINESS_UPDATE_SCHEMA,
    "review_messages": MESSAGE_SCHEMA,
    "view_requests": VIEW_REQUEST_SCHEMA,
    "trending_requests": TRENDING_REQUEST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table with its fixed schema.

    The schema is applied on read, so the scan only decodes the columns a
    query keeps and filters reach the Parquet reader.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a JSON-lines export with the table's fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).option("mode", "PERMISSIVE").json(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, the format of the exports; null fields are omitted."""
    df.write.mode("overwrite").json(path)
