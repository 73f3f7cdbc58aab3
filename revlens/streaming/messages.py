"""Decoding review messages from the review topic.

A message is valid when its value is UTF-8 text of one JSON object whose
review_id, user_id, business_id and text are present and not JSON null.
Everything else is routed to a rejects output with the first reason that
applies; bad stars or dates do not reject a message. Decoding is built from
SQL expressions (UTF-8 check, JSON parse into a variant, field extraction),
so it runs the same way on a stream and on a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.values import parse_local_time, to_number, to_whole

TEXT_FIELDS = ("review_id", "user_id", "business_id", "user_loc", "text", "date")
REQUIRED_FIELDS = ("review_id", "user_id", "business_id", "text")
# Reject reasons, in the order they are tested.
REASONS = ("malformed", "missing_review_id", "missing_user_id", "missing_business_id",
           "missing_text")


def _is_one_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    The parser stops after a first value. Within brackets a second value would
    be a second element, or an error without its comma; behind a key, what a
    comma leads to would have to be a key as well.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("\n}")))
    only = F.try_variant_get(listed, "$[0]", "map<string,variant>")
    # Text that closes the bracket itself would hide what follows from the parser.
    closed = F.try_variant_get(keyed, "$.v", "map<string,variant>")
    one = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.coalesce(only.isNotNull() & closed.isNotNull() & one, F.lit(False))


def _as_written(text: Column, name: str, value: Column) -> Column:
    """The field's value; of a number the digits in the message, which parsing would normalise."""
    written = F.regexp_extract(text, rf'"{name}"\s*:\s*(-?\d[\d.eE+-]*)', 1)
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(r"^-?\d") & same, written).otherwise(value)


def decode(messages: DataFrame) -> DataFrame:
    """Messages with ``is_object`` and the review fields as text (null when absent).

    Keeps partition, offset, timestamp and the raw value; adds ``reason`` (null
    for a valid message). A number in a text field reads as it was written; of
    a repeated key the last value counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    names = (*TEXT_FIELDS, "stars", "useful")
    out = (messages
           .withColumn("is_object", F.coalesce(F.is_valid_utf8(text), F.lit(False)) & _is_one_object(text))
           .withColumn("_fields", F.when(F.col("is_object"), F.from_json(
               text, ", ".join(f"`{name}` string" for name in names)))))
    for name in names:
        out = out.withColumn(f"f_{name}", _as_written(text, name, F.col(f"_fields.{name}")))
    reason = F.when(~F.col("is_object"), F.lit(REASONS[0]))
    for name, why in zip(REQUIRED_FIELDS, REASONS[1:]):
        reason = reason.when(F.col(f"f_{name}").isNull(), F.lit(why))
    return out.withColumn("reason", reason).drop("_fields")


def parsed_fields(decoded: DataFrame) -> DataFrame:
    """Objects only: partition, offset, timestamp and typed review fields."""
    return (decoded.where(F.col("is_object"))
            .select("partition", "offset", "timestamp",
                    *[F.col(f"f_{n}").alias(n) for n in
                      ("review_id", "user_id", "business_id", "user_loc", "text", "date")],
                    to_number("f_stars").alias("stars"),
                    to_whole("f_useful").alias("useful")))


def rejects(decoded: DataFrame) -> DataFrame:
    """Invalid messages with their reason and raw payload."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value"))


def valid_reviews(decoded: DataFrame) -> DataFrame:
    """Valid messages as typed review rows for the keyed review table.

    Columns: partition, offset, timestamp, value, review_id, user_id,
    business_id, user_loc, review, stars, useful, date, date_text.
    """
    return (decoded.where(F.col("reason").isNull())
            .select("partition", "offset", "timestamp", "value",
                    F.col("f_review_id").alias("review_id"),
                    F.col("f_user_id").alias("user_id"),
                    F.col("f_business_id").alias("business_id"),
                    F.col("f_user_loc").alias("user_loc"),
                    F.col("f_text").alias("review"),
                    to_number("f_stars").alias("stars"),
                    to_whole("f_useful").alias("useful"),
                    parse_local_time("f_date").alias("date"),
                    F.col("f_date").alias("date_text")))
