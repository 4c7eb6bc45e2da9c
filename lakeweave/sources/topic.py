"""Message topics: decoding Kafka-shaped records (key, value, topic, partition, offset,
timestamp) into flat bronze rows.

The same decoding serves a live ``kafka`` source and a message log stored as files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeweave.operators.dedup import first_per_key

ORDER_TOPIC = "order-stream-v2"
INVENTORY_TOPIC = "inventory-stream-v2"

# Payload layouts of the two topics.
ORDER_PAYLOAD = (
    "order_id string, transaction_date string, stock_date string, "
    "product_id bigint, customer_id bigint, store_id bigint, quantity int"
)
INVENTORY_PAYLOAD = (
    "inventory_date string, stock_date string, store_id bigint, product_id bigint, "
    "stock_on_hand int, reorder_flag int"
)

MESSAGE_ID = ["topic", "partition", "offset"]


def dealt_by_position(log: DataFrame) -> DataFrame:
    """``log`` with all copies of a message in one task. Copies are few, so dropping them before
    the shuffle too would only make every task sort all the payloads that it reads."""
    return log.repartition("partition", "offset")


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated rows of a message log are copies."""
    return first_per_key(dealt_by_position(log), MESSAGE_ID, [])


def computed_for(column: Column, use: Callable[[Column], Column]) -> Column:
    """``use(column)``, with a costly column computed once however often ``use`` names it. Spark
    would parse JSON text again for every field that is taken from it."""
    return F.transform(F.array(column), use)[0]


def parse_object(value: Column, fields: str) -> Column:
    """The fields of a UTF-8 JSON object as a struct; NULL if the value is anything else, such
    as truncated text or an object with more text behind it. A field that is missing, JSON
    null or of another JSON type is NULL; further fields are ignored."""
    schema = T.StructType.fromDDL(fields)
    # Spark turns any JSON value into text, so text fields are read with their type.
    typed = ", ".join(f"{f.name}: {'variant' if f.dataType == T.StringType() else f.dataType.simpleString()}" for f in schema)
    text = value.cast("string")
    # The parser stops where an object ends. The second field is reached only if nothing but
    # one whole value stands before it.
    framed = F.concat(F.lit('{"message":'), text, F.lit(',"whole":true}'))
    parsed = F.from_json(framed, f"message struct<{typed}>, whole boolean")

    def checked(found: Column) -> Column:
        message = found["message"]
        columns = []
        for field in schema:
            value = message[field.name]
            if field.dataType == T.StringType():
                value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
            columns.append(value.alias(field.name))
        return F.when(found["whole"] & message.isNotNull(), F.struct(*columns))

    return F.when(F.is_valid_utf8(text), computed_for(parsed, checked))


def decode(messages: DataFrame, payload_ddl: str, keep_position: bool = False, counts: Observation | None = None) -> DataFrame:
    """Flatten messages: ``record_key``, the payload fields, ``kafka_timestamp``, ``_source``.

    A value that is no JSON object gives NULL in all payload fields (see ``parse_object``).
    ``counts`` observes the ``rows`` and how many of them are ``undecodable`` in this way.
    """
    position = ["partition", "offset"] if keep_position else []
    decoded = messages.select(
        F.col("key").cast("string").alias("record_key"),
        parse_object(F.col("value"), payload_ddl).alias("_data"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("topic").alias("_source"),
        *position,
    )
    if counts is not None:
        decoded = decoded.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_data").isNull()).alias("undecodable"))
    return decoded.select("record_key", "_data.*", "kafka_timestamp", "_source", *position)


def topic_messages(log: DataFrame, topic: str) -> DataFrame:
    """Distinct messages of one topic."""
    return distinct_messages(log.filter(F.col("topic") == topic))


def message_problem() -> Column:
    """Column classifying a message value: null_value, not_json, missing_fields or ok."""

    def problem(ids: Column) -> Column:
        return (
            F.when(ids.isNull(), F.lit("not_json"))
            .when(ids["store_id"].isNull() | ids["product_id"].isNull(), F.lit("missing_fields"))
            .otherwise(F.lit("ok"))
        )

    ids = parse_object(F.col("value"), "store_id bigint, product_id bigint")
    return F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(computed_for(ids, problem))
