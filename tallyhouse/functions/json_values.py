"""Strict JSON parsing into typed columns, treating 7, 7.5 and "7" as three distinct types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text_values import parse_iso_timestamp

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def build_object_schema(fields: Mapping[str, str]) -> str:
    """Build the struct schema for a JSON object from each field's SQL type or nested `build_object_schema` result.

    Spark's parser is only strict about integers: it coerces any value to a string, and strings to decimals. These
    fields are parsed as variants, which preserve the JSON type, and then converted by `from_json_value`.
    """

    def get_parse_type(sql_type: str) -> str:
        if sql_type == "string" or sql_type.startswith("decimal"):
            return "variant"
        return "string" if sql_type == "timestamp" else sql_type

    return f"struct<{', '.join(f'{name}: {get_parse_type(sql_type)}' for name, sql_type in fields.items())}>"


def from_json_value(value: Column, sql_type: str) -> Column:
    """Cast a parsed JSON value to `sql_type`, returning null on a JSON type mismatch or a failed cast.

    Strings and ISO-8601 timestamps require JSON strings. Decimals accept any number and round half-up.
    Integers require a number with no fraction or exponent.
    """
    if sql_type == "string":
        return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
    if sql_type.startswith("decimal"):
        return F.when(
            ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
            value.try_cast(sql_type),
        )
    return parse_iso_timestamp(value) if sql_type == "timestamp" else value


def is_rounded_number(value: Column) -> Column:
    """Check whether a variant holds a double whose precision loss could affect a monetary amount.

    This applies to numbers with an exponent or very many digits. They must be parsed as decimals to be exact.
    """
    return (F.schema_of_variant(value) == "DOUBLE") & F.abs(
        value.try_cast("double")
    ).between(1e-3, 1e38)


def with_parsed_object(
    df: DataFrame, output_col: str, json_text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Add the struct `output_col`, null unless the input is exactly one JSON object. Invalid fields are null.

    Spark's parser ignores trailing content after the first value. To detect this, the input is wrapped
    in an array with its checksum appended as a sentinel. Finding the checksum at index 1 proves that
    the parser consumed the entire input as one value.
    """
    checksum = F.xxhash64(json_text)
    wrapped_json = F.concat(
        F.lit('{"pair":['),
        json_text,
        F.lit(',{"_checksum":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    schema = f"pair array<{build_object_schema({**fields, '_checksum': 'bigint'})}>, misfit string"
    # The parser reports both type mismatches and syntax errors as corrupt records. Only those few rows
    # are reparsed without a schema to distinguish the two cases.
    parsed_checksum = F.when(
        F.col("_parsed.misfit").isNull(), F.get("_parsed.pair", 1)["_checksum"]
    ).otherwise(
        F.try_variant_get(
            F.try_parse_json(wrapped_json), "$.pair[1]._checksum", "bigint"
        )
    )
    return (
        df.withColumn(
            "_parsed", F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            output_col, F.when(parsed_checksum == checksum, F.get("_parsed.pair", 0))
        )
        .drop("_parsed")
    )
