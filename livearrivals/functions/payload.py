"""Decoding and parsing of raw feed payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from livearrivals.schema import CLEAN_WIRE_SCHEMA, PREDICTION_SCHEMA

# The parser's lenient forms are malformed JSON here.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD.

    Nothing else changes: no trimming or normalisation, and the texts ``null``
    and ``[]`` stay as they are.
    """
    return F.make_valid_utf8(value.cast("string"))


TEXT_FIELDS = [f.name for f in PREDICTION_SCHEMA.fields if f.dataType == T.StringType()]
# The same elements with text fields that remember the JSON type they came from.
TYPED_SCHEMA = T.StructType([T.StructField(f.name, T.VariantType() if f.name in TEXT_FIELDS else f.dataType) for f in PREDICTION_SCHEMA.fields])
# Such a field before a boolean, an object or an array, or a name that may be written with escapes.
DOUBTFUL = rf'"({"|".join(TEXT_FIELDS)})"\s*:\s*[tf{{\[]|\\u00[4-7]'


def is_json(json_str: Column) -> Column:
    """Whether a text is one whole JSON value of any kind."""
    enclosed = F.concat(F.lit('{"payload":['), json_str, F.lit('],"end":1}'))
    parsed = F.from_json(enclosed, "payload array<variant>, end int", STRICT_JSON)
    return F.coalesce((parsed["end"] == 1) & (F.size(parsed["payload"]) == 1), F.lit(False))


def _text(value: Column) -> Column:
    """The text of a JSON string or number; NULL for other types."""
    return F.when(F.schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL|FLOAT|DOUBLE)"), value.cast("string"))


def parse_payload(json_str: Column) -> Column:
    """Permissive parse of a payload into an array of nine-field predictions.

    Field names match case-sensitively, unknown fields are ignored, a missing or
    wrongly typed field is NULL (numbers in text fields keep their text), a lone
    object becomes a one-element array, and ``null``, malformed JSON (also with text
    behind the value) or an array holding a non-object element give NULL.
    """
    def typed(element: Column) -> Column:
        fields = [(_text(element[f.name]) if f.name in TEXT_FIELDS else element[f.name]).alias(f.name) for f in PREDICTION_SCHEMA.fields]
        return F.when(element.isNotNull(), F.struct(*fields))

    def elements(parsed: Column) -> Column:
        plain = F.when((parsed["end"] == 1) & (F.size(parsed["payload"]) == 1), parsed["payload"][0])
        return F.when((parsed["end"] == 2) & (F.size(parsed["typed"]) == 1), F.transform(parsed["typed"][0], typed)).otherwise(plain)

    # The parser stops after the first value and would pass over text behind it. Put inside
    # an object, in front of a field, the payload must end where its value ends.
    lone = json_str.rlike(r"^\s*\{")
    # Text fields take any JSON value as its text. Only where one may hold a boolean, an
    # object or an array is the payload read with types, which takes longer.
    doubtful = json_str.rlike(DOUBTFUL)
    enclosed = F.concat(
        F.when(doubtful, '{"typed":[').otherwise('{"payload":['), F.when(lone, "[").otherwise(""), json_str,
        F.when(lone, "]").otherwise(""), F.when(doubtful, '],"end":2}').otherwise('],"end":1}'))
    schema = T.StructType([
        T.StructField("payload", T.ArrayType(T.ArrayType(PREDICTION_SCHEMA))), T.StructField("typed", T.ArrayType(T.ArrayType(TYPED_SCHEMA))),
        T.StructField("end", T.IntegerType())])
    # As an array's only element, the parsed payload is worked out once for all its uses.
    return F.transform(F.array(F.from_json(enclosed, schema, STRICT_JSON)), elements)[0]


def parse_clean_message(json_str: Column) -> Column:
    """Parse one clean-topic JSON object; missing keys give NULL fields."""
    return F.from_json(json_str, CLEAN_WIRE_SCHEMA, STRICT_JSON)
