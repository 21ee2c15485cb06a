"""Strict JSON parsing with lenient type coercion.

Producers may encode numbers and booleans as strings or send truncated messages. A document must be
exactly one valid JSON object. Each field is read as a string and cast independently, so a type
mismatch in one field does not affect the others.
"""

import secrets
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.times import parse_iso

# Appended to the input before parsing. It is random so that producers cannot forge the end marker.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def with_json_document(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse `json_col` into a `document` column of type `schema`.

    `schema` is a struct or map type that may contain variants. The document is null unless the
    input is exactly one valid JSON object, and fields that do not match their type are null.
    Duplicate keys resolve to the last value; this enables
    `spark.sql.variant.allowDuplicateKeys` on the session.
    """
    parsed_df = df.withColumn("parsed", _parse_with_sentinel(json_col))
    return _with_document_column(
        parsed_df, _extract_complete_document(F.col("parsed"), schema)
    )


def with_json_record(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse a struct of known fields like `with_json_document`, but more than twice as fast.

    `from_json` is fast but cannot distinguish malformed JSON from a type mismatch. It handles the
    valid records, which are the vast majority, and the rest fall back to the strict parser.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['),
        json_col,
        F.lit(f',{{"{_END_SENTINEL}":true}}]}}'),
    )
    wrapper_schema = f"{_END_SENTINEL} array<{schema[:-1]}, {_END_SENTINEL} boolean>>, _corrupt_record string"
    record, sentinel = (F.get(f"parsed.{_END_SENTINEL}", index) for index in (0, 1))
    is_valid = sentinel[_END_SENTINEL] & F.isnull("parsed._corrupt_record")
    document = F.when(is_valid, record.dropFields(_END_SENTINEL)).otherwise(
        _extract_complete_document(_parse_with_sentinel(json_col), schema)
    )
    return _with_document_column(
        df.withColumn(
            "parsed", F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
        ),
        document,
    )


def _parse_with_sentinel(json_col: str) -> Column:
    """Parse JSON with a sentinel appended, because Spark ignores content after the first value."""
    return F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(f',"{_END_SENTINEL}"]'))
    )


def _extract_complete_document(parsed: Column, schema: str) -> Column:
    """Return the first value, or null if extra content (e.g. a second record) follows it."""
    is_complete = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
    return F.when(is_complete, F.try_variant_get(parsed, "$[0]", schema))


def _with_document_column(df: DataFrame, document: Column) -> DataFrame:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The generator blocks predicate pushdown, so later filters cannot make Spark re-parse the JSON.
    return df.withColumn("document", F.explode(F.array(document))).drop("parsed")


def parse_as_type(column: ColumnOrName, data_type: str) -> Column:
    """Cast a string column to `data_type`, or null if invalid. Integer casts truncate fractions."""
    column = as_column(column)
    if data_type == "string":
        return column
    if data_type == "timestamp_ntz":
        return parse_iso(column)
    if data_type == "boolean":
        return F.when(column.rlike(r"(?i)\A(true|false)\z"), column.try_cast("boolean"))
    number = column.try_cast("double")
    return F.when(
        column.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")),
        number.try_cast(data_type),
    )


def json_type(value: ColumnOrName, whole_numbers_as: str = "number") -> Column:
    """Return the JSON type of a variant: null, string, boolean, array, object or number."""
    type_names = {
        "VOID": "null",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
        "BIGINT": whole_numbers_as,
    }
    type_map = F.create_map(*map(F.lit, chain(*type_names.items())))
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    # An integer that overflows a bigint is parsed as a decimal.
    is_large_integer = variant_type.rlike(r"DECIMAL\((19|[23]\d),0\)")
    return F.coalesce(
        type_map[variant_type],
        F.when(is_large_integer, whole_numbers_as),
        F.lit("number"),
    )
