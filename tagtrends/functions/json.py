"""JSON and UTF-8 expressions for feed lines, post messages and boards.

Spark's JSON reader is lenient in two ways that matter here: it accepts text
after the first complete value ('{"a":1} junk') and, by default, single
quotes.  A strict check wraps the input as ``[<input>,{}]`` and parses it as
an array of objects: the wrapper only parses when the input is exactly one
JSON value, and an element that is not an object makes the whole parse fail.
So the input is one strict JSON object exactly when the result has two
elements and the first is not null.  This is a single streaming parse per
value, done by the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends.functions.text import col_of

# Reader options for strict JSON (RFC 8259): no single quotes, no NaN/Infinity.
# Unquoted control characters, comments, leading zeros and unquoted names are
# already rejected by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The fields of a raw feed document that the jobs read.
FEED_DOC_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("coordinates", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
])

# The same with what a table of posts needs besides: author, time of writing, and delete notices.
FEED_EVENT_SCHEMA = T.StructType([
    *FEED_DOC_SCHEMA.fields,
    T.StructField("created_at", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())])),
    T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])),
])

# A post message: one object whose "text" member is the post text.
POST_MESSAGE_SCHEMA = T.StructType([T.StructField("text", T.StringType())])

# A leaderboard snapshot: one object from tag to count, member order = rank.
BOARD_SCHEMA = T.MapType(T.StringType(), T.LongType())


# The text is read as the first element of an array whose second element holds
# the text's own hash.  Text that closes the array early cannot contain that hash,
# so trailing text never passes.
_SEAL = "_seal"


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":'), F.xxhash64(text).cast("string"), F.lit("}]"))


def _is_sealed(parsed: Column, text: Column) -> Column:
    """True when the array read from the wrapped text holds one element before its seal."""
    return (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & (F.get(parsed, 1)[_SEAL] == F.xxhash64(text))


def is_json_object(text: str | Column) -> Column:
    """True when the text is exactly one strict JSON object (null text -> false)."""
    c = col_of(text)
    probe = F.from_json(_wrapped(c), T.ArrayType(T.StructType([T.StructField(_SEAL, T.LongType())])), STRICT_JSON)
    sealed = (F.size(probe) == 2) & (F.get(probe, 1)[_SEAL] == F.xxhash64(c))
    return F.coalesce(sealed & F.get(probe, 0).isNotNull(), F.lit(False))


def parse_object(text: str | Column, schema: T.StructType) -> Column:
    """Fields of a JSON object by ``schema``; null unless the text is one strict object.

    Members that are numbers or objects but read as STRING come out as their
    JSON text ('{"text": 12}' gives '12').  Escapes are decoded; surrogate
    pairs become one character.

    The common case costs one parse: the wrapped text is read as an array of
    ``schema`` objects.  Only when that fails (not one strict object, or a
    member whose type does not fit the schema) is the text probed for
    strictness and, if it is an object, parsed on its own, which keeps the
    members that do fit.
    """
    c = col_of(text)
    sealed = T.StructType([*schema.fields, T.StructField(_SEAL, T.LongType())])
    fast = F.from_json(_wrapped(c), T.ArrayType(sealed), STRICT_JSON)
    first = F.get(fast, 0)
    return (F.when(_is_sealed(fast, c), F.struct(*[first[f.name].alias(f.name) for f in schema.fields]))
            .when(is_json_object(c), F.from_json(c, schema, STRICT_JSON)))


def string_or_number(member: Column, document: Column, path: str) -> Column:
    """A member read as STRING, kept only when it is a JSON string or number.

    Booleans, objects and arrays also come out of a STRING field, as their JSON
    text, which cannot be told from a string with the same characters.  Only
    values that look like such text ('true', 'false', or starting with '{' or
    '[') pay for a second parse of ``document`` that reads the member's type.
    """
    looks_other = member.isin("true", "false") | member.startswith("{") | member.startswith("[")
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(document), path, "variant"))
    scalar = kind.isin("STRING", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(member.isNull(), F.lit(None)).when(~looks_other, member).when(scalar, member)


def parse_board(text: str | Column) -> Column:
    """A board as MAP<STRING, BIGINT> in written member order.

    Null unless the text is one strict JSON object whose member values are all
    integers.  Map entries keep the order of the members as written, which is
    the rank order of a published board.
    """
    c = col_of(text)
    parsed = F.from_json(_wrapped(c), T.ArrayType(BOARD_SCHEMA), STRICT_JSON)
    whole = F.forall(F.map_values(F.get(parsed, 0)), lambda v: v.isNotNull())
    return F.when(_is_sealed(parsed, c) & whole, F.get(parsed, 0))


def utf8_text(payload: str | Column) -> Column:
    """Message bytes as text; null for null or invalid UTF-8 bytes."""
    s = col_of(payload).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def encode_text_message(text: str | Column) -> Column:
    """UTF-8 bytes of the JSON object {"text": <text>}."""
    return F.to_json(F.struct(col_of(text).alias("text"))).cast("binary")


def decode_text_message(payload: str | Column) -> Column:
    """The "text" member of a post message when it is a string or number, else null."""
    text = utf8_text(payload)
    return string_or_number(parse_object(text, POST_MESSAGE_SCHEMA)["text"], text, "$.text")
