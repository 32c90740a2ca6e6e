"""Record layout of the card catalog and the column lists of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()


def _strings() -> T.ArrayType:
    return T.ArrayType(_S)


RULING = T.StructType([T.StructField("date", _S), T.StructField("text", _S)])
FOREIGN_NAME = T.StructType([
    T.StructField("name", _S), T.StructField("language", _S), T.StructField("text", _S),
    T.StructField("type", _S), T.StructField("flavor", _S), T.StructField("imageUrl", _S),
    T.StructField("multiverseid", T.LongType()),
])
LEGALITY = T.StructType([T.StructField("format", _S), T.StructField("legality", _S)])

# The 39 fields of one card record, in the order the card API delivers them.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("name", _S), ("multiverse_id", _S), ("layout", _S), ("names", _strings()),
    ("mana_cost", _S), ("cmc", T.DoubleType()), ("colors", _strings()),
    ("color_identity", _strings()), ("type", _S), ("supertypes", _strings()),
    ("subtypes", _strings()), ("rarity", _S), ("text", _S), ("flavor", _S), ("artist", _S),
    ("number", _S), ("power", _S), ("toughness", _S), ("loyalty", _S),
    ("variations", _strings()), ("watermark", _S), ("border", _S),
    ("timeshifted", T.BooleanType()), ("hand", _S), ("life", _S), ("reserved", T.BooleanType()),
    ("release_date", _S), ("starter", T.BooleanType()), ("rulings", T.ArrayType(RULING)),
    ("foreign_names", T.ArrayType(FOREIGN_NAME)), ("printings", _strings()),
    ("original_text", _S), ("original_type", _S), ("legalities", T.ArrayType(LEGALITY)),
    ("source", _S), ("image_url", _S), ("set", _S), ("set_name", _S), ("id", _S),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
RECORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])

# A fetched record as stored in card_records: the 39 fields plus fetch metadata.
FETCH_FIELDS = [("snapshot_day", T.DateType()), ("fetched_at", T.TimestampType()),
                ("page", T.IntegerType())]
CARD_RECORD_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(n, t) for n, t in FETCH_FIELDS])
CARD_RECORD_COLUMNS = [f.name for f in CARD_RECORD_SCHEMA.fields]

# Records parsed from API pages carry the page they came from.
PARSED_RECORD_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [
    T.StructField("snapshot_day", T.DateType()), T.StructField("page_no", T.IntegerType())])

API_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("snapshot_day", T.DateType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", _S),
])

API_REPLY_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("replied_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", _S),
])

SERVING_COLUMNS = ["card_id", "name", "text", "artist", "image_url"]
SERVING_SCHEMA = T.StructType([T.StructField(c, _S) for c in SERVING_COLUMNS])

SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("session_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("logged_at", T.TimestampType()),
    T.StructField("channel", _S), T.StructField("term", _S),
])

TABLE_SCHEMAS = {
    "card_records": CARD_RECORD_SCHEMA,
    "api_pages": API_PAGE_SCHEMA,
    "api_replies": API_REPLY_SCHEMA,
    "serving_cards": SERVING_SCHEMA,
    "search_log": SEARCH_LOG_SCHEMA,
}

# Silver parent table: the scalar attributes of a record, keyed by card_id.
SILVER_CARD_COLUMNS = ["card_id", "name", "mana_cost", "cmc", "type", "rarity", "text", "power",
                       "toughness", "artist", "image_url", "set", "set_name"]

# Fields of the nested arrays that become silver child tables: (source field, output name).
FOREIGN_NAME_FIELDS = [("name", "foreign_name"), ("language", "language"), ("text", "foreign_text"),
                       ("type", "foreign_type"), ("flavor", "flavor"), ("imageUrl", "foreign_image_url")]
LEGALITY_FIELDS = [("format", "format"), ("legality", "legality")]
RULING_FIELDS = [("date", "ruling_date"), ("text", "ruling_text")]

ARRAY_FIELDS = [n for n, t in RECORD_FIELDS if isinstance(t, T.ArrayType)]
BOOLEAN_FIELDS = [n for n, t in RECORD_FIELDS if isinstance(t, T.BooleanType)]
NUMBER_FIELDS = [n for n, t in RECORD_FIELDS if isinstance(t, T.DoubleType)]
STRING_FIELDS = [n for n, t in RECORD_FIELDS if isinstance(t, T.StringType)]
