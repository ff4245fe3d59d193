"""Encode and decode order message payloads: one flat JSON object of string values per row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.datasets import TIME, Dataset, Field, text_ddl

# The default null token in outgoing payloads, and its per-field override.
NULL_TEXT = "nan"
NULL_TEXT_BY_FIELD = {"order_purchase_timestamp": "NaT"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def encode_payload(dataset: Dataset) -> Column:
    """Serialize the dataset's columns as a JSON object of strings, dropping fractional seconds."""

    def encode_field(field: Field) -> Column:
        text = f"string(`{field.name}`)"
        if field.kind == TIME:
            text = f"substring_index({text}, '.', 1)"
        null_text = NULL_TEXT_BY_FIELD.get(field.name, NULL_TEXT)
        return F.expr(f"coalesce({text}, '{null_text}')").alias(field.name)

    return F.to_json(F.struct(*map(encode_field, dataset.fields)))


def _parse_single_json_object(
    payload: Column, data_type: str, sentinel_field: str
) -> Column:
    """Parse the payload as a struct or map, or return null if it isn't exactly one JSON object.

    An unquoted ``NaN`` is read as null. Spark's parser stops after the first value and ignores
    trailing content. To detect it, the payload is parsed as the first of two array elements, and
    the second must be an appended sentinel. The sentinel holds the payload's own hash, so a
    payload can't forge it. ``data_type`` must be able to hold ``sentinel_field``.
    """
    without_nan = F.when(
        payload.contains("NaN"), F.regexp_replace(payload, _BARE_NAN_PATTERN, "$1null")
    ).otherwise(payload)
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(
        F.lit("["),
        without_nan,
        F.lit(f',{{"{sentinel_field}":"'),
        sentinel,
        F.lit('"}]'),
    )

    def unwrap_payload(values: Column) -> Column:
        has_sentinel = (F.size(values) == 2) & (
            F.get(values, 1)[sentinel_field] == sentinel
        )
        return F.when(has_sentinel, F.get(values, 0))

    # Bind the array to a lambda variable so it is parsed once, however often it is referenced.
    parsed = F.from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    return F.get(F.transform(F.array(parsed), unwrap_payload), 0)


def decode_payload(payload: Column, fields: Sequence[Field]) -> Column:
    """Return ``fields`` as a struct of strings, or null if the payload isn't one JSON object."""
    return _parse_single_json_object(
        payload, f"struct<{text_ddl(fields)}>", fields[0].name
    )


def payload_entries(payload: Column) -> Column:
    """Return top-level ``key``/``value`` strings in order, with duplicates, or null if invalid."""
    return F.map_entries(
        _parse_single_json_object(payload, "map<string, string>", "seal")
    )
