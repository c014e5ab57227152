"""Decoding of raw JSON messages for both batch and streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.measures import null_if_invalid
from dewline.schemas import MEASURES, READING_FIELDS

# Spark's JSON reader accepts single quotes and unquoted NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The validation pattern and data type of each field. Casts alone accept many more formats.
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+ *+\z"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"
_FIELD_SPECS = {
    "device_type_id": (r"\A *+[+-]?\d++ *+\z", "long"),
    "event_time": (rf"\A{_TIMESTAMP_PATTERN}\z", "timestamp"),
    "temperature": (_NUMBER_PATTERN, "double"),
    "humidity": (_NUMBER_PATTERN, "double"),
}

# The canonical payload layout, written by healthy producers and the publisher.
_INTEGER_PATTERN = r"-?(?:[1-9]\d*+|0)"
_CANONICAL_LAYOUT_PATTERN = (
    rf'\A\{{"device_type_id": ?{_INTEGER_PATTERN}, ?"event_time": ?"{_TIMESTAMP_PATTERN}", ?'
    rf'"temperature": ?{_INTEGER_PATTERN}(?:\.\d++)?, ?"humidity": ?{_INTEGER_PATTERN}(?:\.\d++)?\}}\z'
)


def decode(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode the `payload` column, adding the four typed reading fields and `is_object`.

    Fields are extracted as strings and cast independently, so numbers may be quoted and an invalid
    field becomes null without affecting the others. A payload that is not a valid JSON object yields
    four nulls. With `strict`, a field that is present but invalid fails the query instead.

    Creating a JSON parser per message costs more than the rest of a typical job, so payloads in
    the canonical layout are split on their delimiters and only the others are parsed as JSON.
    """
    canonical_fields = _extract_canonical_fields(F.col("payload"))
    fields = F.struct(
        "is_object",
        *[_cast_field(name, canonical_fields[name], strict) for name in _FIELD_SPECS],
    )
    # The generator blocks predicate pushdown, which would duplicate the parsing in every filter.
    return inspect_payloads(messages).select(
        *messages.columns, F.inline(F.array(fields))
    )


def inspect_payloads(messages: DataFrame) -> DataFrame:
    """Add `usual` (canonical layout flag), `texts` (parsed fields if non-canonical) and `is_object`."""
    payload = F.col("payload")
    is_canonical = F.col("usual")
    is_parsed = F.col("texts").isNotNull() & F.col("texts.unreadable").isNull()
    is_valid_json = (
        is_parsed
        & _has_no_trailing_content(payload)
        & ~_has_invalid_unicode_escape(payload)
    )
    return (
        messages.withColumn("usual", payload.rlike(_CANONICAL_LAYOUT_PATTERN))
        .withColumn("texts", F.when(~is_canonical, _parse_json_fields(payload)))
        .withColumn("is_object", F.when(is_canonical, True).otherwise(is_valid_json))
    )


def with_processing_time(readings: DataFrame) -> DataFrame:
    """Add `proc_time`, the wall-clock time at which the query or micro-batch started."""
    return readings.withColumn("proc_time", F.current_timestamp())


def _extract_canonical_fields(payload: Column) -> dict[str, Column]:
    """Extract the fields of a canonical-layout payload as strings."""
    substring_index = F.substring_index
    return {
        "device_type_id": substring_index(substring_index(payload, ",", 1), ":", -1),
        "event_time": substring_index(substring_index(payload, '"', 6), '"', -1),
        "temperature": substring_index(substring_index(payload, ",", 3), ":", -1),
        "humidity": substring_index(substring_index(payload, ":", -1), "}", 1),
    }


def _parse_json_fields(payload: Column) -> Column:
    """Parse the payload's fields as strings, capturing corrupt records in `unreadable`."""
    schema = ", ".join(f"{name} string" for name in (*READING_FIELDS, "unreadable"))
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"}
    return F.from_json(payload, schema, options)


def _has_no_trailing_content(payload: Column) -> Column:
    """Check that nothing follows the first JSON object, as `from_json` ignores trailing content.

    In the common case the first closing brace is the last character. Otherwise the payload must
    parse as exactly one element when wrapped in an array, without closing that array itself.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), payload, F.lit(suffix)))

    ends_at_first_brace = (
        F.octet_length(F.substring_index(payload, "}", 1))
        == F.octet_length(payload) - 1
    )
    return ends_at_first_brace | (
        wrapped_array_length("]").eqNullSafe(1)
        & wrapped_array_length(",0]").eqNullSafe(2)
    )


def _has_invalid_unicode_escape(payload: Column) -> Column:
    """Detect Unicode escapes without four hex digits; `from_json` accepts some non-hex letters."""
    return payload.contains(r"\u") & payload.rlike(
        r"(?<!\\)(?:\\\\)*+\\u(?!\p{XDigit}{4})"
    )


def _cast_field(name: str, canonical_text: Column, strict: bool) -> Column:
    pattern, data_type = _FIELD_SPECS[name]
    is_canonical = F.col("usual")
    parsed_text = F.when(F.col("is_object"), F.col("texts")[name])
    valid_text = F.when(is_canonical, canonical_text).when(
        parsed_text.rlike(pattern), parsed_text
    )
    value = valid_text.try_cast(data_type)
    if name in MEASURES:
        value = null_if_invalid(value)
    if strict:
        raw_text = F.when(is_canonical, canonical_text).otherwise(parsed_text)
        error = F.raise_error(F.concat(F.lit(f"unfit {name}: "), raw_text))
        value = F.when(raw_text.isNotNull(), F.coalesce(value, error))
    return value.alias(name)
