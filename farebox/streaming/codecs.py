"""Message codecs: JSON and delimited values to typed columns, and back.

Every codec is a DataFrame transform over Kafka record columns, so the same
code decodes a batch read of a topic and a live stream.  A value that is
null, or not a JSON object, is flagged so the caller can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import columns as C

_OBJECT = T.MapType(T.StringType(), T.StringType(), True)


def value_text(col: str = "value") -> Column:
    """The message value as UTF-8 text."""
    return F.col(col).cast("string")


def key_text(col: str = "key") -> Column:
    """The message key as UTF-8 text (null stays null)."""
    return F.col(col).cast("string")


def only_object(text: Column, schema: T.DataType) -> Column:
    """An array whose first element is the JSON object that ``text`` consists of; null if it is anything else.

    The parser stops at the end of the first value and ignores what follows.  So the
    text is parsed as an array's first element, before an object of our own: only if
    both are found does the text end where its object does.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"":""}]')), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.when(F.size(listed) == 2, listed)


def with_json_object(messages: DataFrame, alias: str = "doc") -> DataFrame:
    """Add the value parsed as a JSON object (a string map); null when it is not one.

    A string map keeps every field's text (JSON numbers in plain decimal)
    and tells an absent key apart from a JSON null.
    """
    return messages.withColumn("_listed", only_object(value_text(), _OBJECT)).withColumn(
        alias, F.get("_listed", F.lit(0))).drop("_listed")


def split_decoded(decoded: DataFrame, ok: Column) -> tuple[DataFrame, DataFrame]:
    """(rows that decoded, raw messages that did not) by the ``ok`` predicate."""
    bad = decoded.where(~F.coalesce(ok, F.lit(False))).select(
        "key", "value", "topic", "partition", "offset", "timestamp")
    return decoded.where(ok), bad


def field_or_alias(doc: Column, name: str, alias: str) -> Column:
    """Field ``name``, or ``alias`` when ``name`` is absent (older producers)."""
    return F.when(F.map_contains_key(doc, name), doc[name]).otherwise(doc[alias])


# --------------------------------------------------------------------------
# topic-specific decoders
# --------------------------------------------------------------------------

RIDE_FIELDS = [
    ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"), ("trip_distance", "double"), ("RatecodeID", "int"),
    ("store_and_fwd_flag", "text"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("payment_type", "text"), ("fare_amount", "double"), ("extra", "double"),
    ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]


def typed(text: Column, kind: str) -> Column:
    """Convert a JSON field's text to a column kind; unconvertible text is null."""
    if kind == "text":
        return text
    if kind in ("int", "bigint"):
        return C.parse_int(text, kind)
    if kind == "double":
        return C.parse_double(text)
    if kind == "float":
        return C.parse_double(text).cast("float")
    if kind == "timestamp":
        return C.parse_time(text)
    raise ValueError(kind)


def decode_rides(messages: DataFrame) -> DataFrame:
    """Ride messages to typed trip columns plus message coordinates.

    Adds ``ok`` (the value is a JSON object), ``key_text``, ``VendorID``
    (from VendorID, or VendorId from older producers) and the 17 other ride
    fields; VendorID and payment_type stay text.
    """
    m = with_json_object(messages, "_doc")
    doc = F.col("_doc")
    cols = {
        "ok": doc.isNotNull(),
        "key_text": key_text(),
        "VendorID": field_or_alias(doc, "VendorID", "VendorId"),
    }
    for name, kind in RIDE_FIELDS:
        cols[name] = typed(doc[name], kind)
    return m.withColumns(cols).drop("_doc")


def decode_pickups(messages: DataFrame) -> DataFrame:
    """Pickup messages: PULocationID and tpep_pickup_datetime, re-keyed by location."""
    m = with_json_object(messages, "_doc")
    doc = F.col("_doc")
    pu = C.parse_int(doc["PULocationID"], "bigint")
    return m.withColumns({
        "ok": doc.isNotNull(),
        "PULocationID": pu,
        "tpep_pickup_datetime": C.parse_time(doc["tpep_pickup_datetime"]),
        "key_text": pu.cast("string"),
    }).drop("_doc")


def decode_green_trips(messages: DataFrame) -> DataFrame:
    """Green trip messages: original time texts, pickup date, typed ids and amounts."""
    m = with_json_object(messages, "_doc")
    doc = F.col("_doc")
    return m.withColumns({
        "ok": doc.isNotNull(),
        "lpep_pickup_datetime": doc["lpep_pickup_datetime"],
        "lpep_dropoff_datetime": doc["lpep_dropoff_datetime"],
        "pickup_date": F.to_date(C.parse_time(doc["lpep_pickup_datetime"])),
        "dropoff_time": C.parse_time(doc["lpep_dropoff_datetime"]),
        "PULocationID": C.parse_int(doc["PULocationID"], "int"),
        "DOLocationID": C.parse_int(doc["DOLocationID"], "int"),
        "passenger_count": C.parse_int(doc["passenger_count"], "int"),
        "trip_distance": C.parse_double(doc["trip_distance"]),
        "tip_amount": C.parse_double(doc["tip_amount"]),
    }).drop("_doc")


def decode_test_events(messages: DataFrame) -> DataFrame:
    """Test events: integral ``test_data`` and an instant from epoch milliseconds.

    Fractions of a millisecond are dropped.
    """
    m = with_json_object(messages, "_doc")
    doc = F.col("_doc")
    millis = F.floor(C.parse_double(doc["event_timestamp"])).cast("bigint")
    return m.withColumns({
        "ok": doc.isNotNull(),
        "test_data": C.parse_int(doc["test_data"], "int"),
        "event_timestamp": F.timestamp_millis(millis),
    }).drop("_doc")


DELIMITED_RIDE = [
    ("vendor_id", "int"), ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"), ("passenger_count", "int"),
    ("trip_distance", "float"), ("payment_type", "int"), ("total_amount", "float"),
]


def decode_delimited(messages: DataFrame, fields=DELIMITED_RIDE, sep: str = ", ") -> DataFrame:
    """Split each value on ``sep`` and type the tokens by position.

    Missing trailing tokens, empty tokens and tokens that do not convert are
    null (``get`` returns null past the end instead of failing).  Adds
    ``ok``, false for a null value.
    """
    parts = F.split(value_text(), sep, -1)
    m = messages.withColumn("_parts", parts)
    cols = {"ok": F.col("value").isNotNull()}
    for i, (name, kind) in enumerate(fields):
        cols[name] = typed(C.empty_as_null(F.get(F.col("_parts"), i)), kind)
    return m.withColumns(cols).drop("_parts")


# --------------------------------------------------------------------------
# encoders
# --------------------------------------------------------------------------

def json_value(fields: dict[str, Column]) -> Column:
    """A JSON object of named columns; nulls are written as JSON null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]),
                     {"ignoreNullFields": "false"})


def delimited_value(cols: list[Column], sep: str = ", ") -> Column:
    """Columns joined with ``sep``; a null becomes the empty string so positions stay."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def messages_of(df: DataFrame, topic: str, key: Column, value: Column,
                key_binary: bool = False) -> DataFrame:
    """Rows as messages: ``topic``, ``key`` (text or bytes) and ``value`` text."""
    k = key.cast("binary") if key_binary else key.cast("string")
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), value.alias("value"))
