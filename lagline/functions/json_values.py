"""Strict JSON parsing.

Text is parsed as VARIANT, which preserves distinctions that `from_json` loses: a missing key versus
an explicit null, and 7 versus 7.0 versus "7".
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A VARIANT is limited to 128 MiB. Input below this size cannot exceed that limit once parsed.
_SAFE_VARIANT_SIZE = 16 << 20


def parse_json_records(
    text: Column, record_schema: str, key: str | None = None
) -> Column:
    """Parse a JSON array into structs of `record_schema`. Elements that are not objects become null.

    The text must be exactly one complete array or, if `key` is given, an object with an array under that key;
    otherwise the result is null. Each element is parsed as a separate VARIANT, so the array can be any length.
    Trailing content is detected as in `parse_json_variant`.
    """
    checksum, (prefix, suffix) = F.xxhash64(text), (
        (f'{{"{key}":[', "]}") if key else ("[", "]")
    )
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f",{prefix}"),
        checksum.cast("string"),
        F.lit(f"{suffix}]"),
    )
    schema = f"array<struct<{key}: array<variant>>>" if key else "array<array<variant>>"
    parsed = F.when(
        text.rlike(rf"\A\s*\{prefix[0]}"),
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS),
    )

    def unwrap(pair: Column) -> Column:
        elements, sentinel = (
            F.get(pair, index)[key] if key else F.get(pair, index) for index in (0, 1)
        )
        is_valid = F.try_variant_get(F.get(sentinel, 0), "$", "bigint") == checksum
        return F.when(
            is_valid,
            F.transform(
                elements, lambda element: F.try_variant_get(element, "$", record_schema)
            ),
        )

    return F.transform(F.array(parsed), unwrap)[0]


def parse_json_variant(text: Column, start_char: str = "{") -> Column:
    """Parse exactly one complete JSON object (or array, if `start_char` is "[") as VARIANT; otherwise return null.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is
    wrapped in an array with its checksum appended as a sentinel, and is accepted only if the checksum is
    parsed as the second element. Valid JSON that exceeds the VARIANT size limit raises an error.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_valid = F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ) == checksum.cast("string")
    size_error = F.raise_error(
        F.lit("a JSON object is sound, but larger than the 128 MiB that can be parsed")
    )
    size_check = F.when(
        (F.octet_length(text) > _SAFE_VARIANT_SIZE) & is_valid, size_error
    )
    parsed = F.when(
        text.rlike(r"\A\s*" + re.escape(start_char)),
        F.coalesce(F.try_parse_json(wrapped), size_check),
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == checksum,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    # Bind the parsed value to a lambda variable so it can be referenced twice without being parsed twice.
    return F.transform(F.array(parsed), unwrap)[0]


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column, data_type: str = "int") -> Column:
    """Cast a JSON integer literal (no quotes, decimal point or exponent) to `data_type` if it fits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a finite JSON number, otherwise null."""
    number = value.try_cast("double")
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
        & (F.abs(number) < float("inf")),
        number,
    )


def whole_number(value: Column) -> Column:
    """Parse an integral JSON number (including 7.0) or a string of digits as a 32-bit integer, otherwise null."""
    text = value.cast("string")
    number = value.try_cast("double")
    is_integral = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN") & (
        number == F.rint(number)
    )
    # Fast path: plain digits are by far the most common case and skip the expensive type check.
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int")).when(
        is_integral, number.try_cast("int")
    )
