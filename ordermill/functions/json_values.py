"""Helpers for reading JSON values without type coercion.

``from_json`` turns ``123`` into ``"123"`` and cannot distinguish a missing key from a null, so payloads
are parsed to ``VARIANT`` instead, where a missing key is SQL null and every present value keeps its
JSON type. The helpers take and return SQL strings so that they can be nested inside lambda expressions.
"""

from collections.abc import Iterable

PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_INTEGER_TOKEN = r"[0-9]+"

# From the end of the previous match, captures everything up to the next number outside a string, then the number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# JSON types keyed by the first three letters of the variant's Spark type name.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def object_type(keys: Iterable[str]) -> str:
    """Return the struct type that selects these keys from an object, leaving their values as ``VARIANT``."""
    return f"STRUCT<{', '.join(f'{key}: VARIANT' for key in keys)}>"


def json_type(value: str) -> str:
    """Return the value's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    map_entries = ", ".join(
        f"'{prefix}', '{name}'" for prefix, name in _JSON_TYPES.items()
    )
    return f"map({map_entries})[left(schema_of_variant({value}), 3)]"


def cast_to(value: str, sql_type: str) -> str:
    """Cast the value to ``sql_type``. A value or element whose structure does not match becomes null."""
    return f"try_variant_get({value}, '$', '{sql_type}')"


def as_text(value: str) -> str:
    """Return the content of a JSON string; null for any other type."""
    return (
        f"if(schema_of_variant({value}) = 'STRING', {cast_to(value, 'STRING')}, NULL)"
    )


def as_number(value: str) -> str:
    """Return a JSON number as a double; null for any other type.

    Casting the value's JSON text is faster than a variant cast, and succeeds only for numbers.
    The exception is a number that overflows a double, which is serialized as the string "Infinity".
    """
    overflow_fallback = (
        f"if(schema_of_variant({value}) = 'DOUBLE', {cast_to(value, 'DOUBLE')}, NULL)"
    )
    return f"coalesce(try_cast(to_json({value}) AS DOUBLE), {overflow_fallback})"


def is_whole(value: str) -> str:
    """Return a SQL condition that is true for an integral JSON number of any magnitude, such as 2 or 2.0."""
    return rf"""if(
        schema_of_variant({value}) = 'DOUBLE',
        rint({cast_to(value, "DOUBLE")}) = {cast_to(value, "DOUBLE")},
        to_json({value}) RLIKE r'\A-?[0-9]+\z')"""


def as_integer(value: str) -> str:
    """Return the exact value of an integral JSON number that fits in 64 bits; otherwise null."""
    from_exponent_form = f"try_cast({cast_to(value, 'DECIMAL(38,0)')} AS BIGINT)"
    return f"if({is_whole(value)}, coalesce(try_cast(to_json({value}) AS BIGINT), {from_exponent_form}), NULL)"


def quoted_decimal(value: str) -> str:
    """Return the content of a JSON string if it is a plain decimal, such as "-12.50"; otherwise null."""
    return f"if({as_text(value)} RLIKE r'{PLAIN_DECIMAL}', {cast_to(value, 'STRING')}, NULL)"


def quote_numbers(text: str, keys: Iterable[str], token_pattern: str) -> str:
    """Quote the numbers under ``keys`` that match ``token_pattern`` in a JSON text.

    This operates on the raw text because parsing loses the distinction between 7, 7.0 and 7.00.
    Keys are matched even if their characters are Unicode-escaped.
    """
    key_pattern = "|".join(
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key) for key in keys
    )
    pattern = rf'("(?:{key_pattern})"\s*:\s*)({token_pattern})(?=\s*[,}}])'
    return f"""regexp_replace({text}, r'{pattern}', '$1"$2"')"""


def extract_raw_member(text: str, key: str) -> str:
    """Extract the JSON of the number or array under ``key`` in a valid object, preserving number formatting.

    Spark's parser would convert numbers to doubles, so they are quoted as strings before parsing. The
    sentinel that delimits them is the text's own hash, so it cannot occur in the text.
    """
    sentinel = f"md5({text})"
    quoted = f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', concat('$1"', {sentinel}, '<$2>', {sentinel}, '"'))"""
    member = f"from_json({quoted}, '{key} string').{key}"
    return f"""regexp_replace({member}, concat('"?', {sentinel}, '<|>', {sentinel}, '"?'), '')"""
