"""Strict, type-aware JSON parsing and field access.

There are two parsers. `parse_object` is fast, but coerces any JSON value to a string where the
schema expects one. `parse_document` preserves each value's JSON type, at about twice the cost.
Nearly every on-chain string starts with `0x`, which no other JSON type can, so callers use the
first parser and only fall back to the second for the few documents with ambiguous types.

Both of Spark's parsers ignore trailing content after the first value. To detect it, the input is
parsed as the array `[text, sentinel]` and is valid only if the second element is the sentinel. The
sentinel is a hash of the input, so the input can't contain it.

A variant normalises some numbers, such as `1.0`, and sorts keys by UTF-16 code unit instead of code
point. The rare documents affected are parsed with `parse_escaped_document`, and `to_compact_json`
reverses the escaping.
"""

from blockmill.functions.binding import let

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE]|-?\d{19})"
# The highest UTF-16 code unit. Its suffix identifies what is escaped: the marker itself (a),
# a supplementary character (b) or a number (n).
_ESCAPE_MARKER = r"\uFFFF"
_ESCAPE_RULES = (
    (r"\x{FFFF}|\\u[fF]{4}", f"{_ESCAPE_MARKER}a"),
    (r"[\x{10000}-\x{10FFFF}]|\\u[dD][89abAB]", f"{_ESCAPE_MARKER}b$0"),
    (
        r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)',
        f'$1"{_ESCAPE_MARKER}n$2"',
    ),
)


def parse_object(text: str, fields: str) -> str:
    """Parse text into a struct of `fields`; null unless it is exactly one matching JSON object."""
    sentinel = f"string(xxhash64({text}))"
    parsed = f"""from_json(
        concat('{{"parts":[', {text}, ',{{"_seal":"', {sentinel}, '"}}]}}'),
        'parts array<struct<{fields}, _seal: string>>, fault string',
        map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'fault'))"""
    is_valid = f"sealed.fault IS NULL AND get(sealed.parts, 1)._seal = {sentinel}"
    return let("sealed", parsed, f"IF({is_valid}, sealed.parts[0], NULL)")


def is_surely_string(text: str) -> str:
    """Check whether a value from `parse_object` is guaranteed to have been a JSON string."""
    return f"(startswith({text}, '0x') IS TRUE)"


def parse_document(text: str) -> str:
    """Parse text for use with `get_field`; null unless it is exactly one JSON value."""
    sentinel = f"xxhash64({text})"
    parsed = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    is_valid = f"try_variant_get(sealed, '$[1]', 'bigint') = {sentinel}"
    return let("sealed", parsed, f"IF({is_valid}, sealed, NULL)")


def get_field(document: str, path: str = "", sql_type: str = "variant") -> str:
    """Extract the value at a path such as `.result`; null if it is absent or can't be cast."""
    return f"try_variant_get({document}, '$[0]{path}', '{sql_type}')"


def is_missing(value: str) -> str:
    """Check whether a variant is absent or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_string(value: str) -> str:
    return f"(schema_of_variant({value}) <=> 'STRING')"


def as_string(value: str) -> str:
    """Cast a JSON string to a SQL string; null for any other type."""
    return f"IF({is_string(value)}, CAST({value} AS string), NULL)"


def as_boolean(value: str) -> str:
    """Cast a JSON boolean to a SQL boolean; null for any other type."""
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def as_bigint(value: str) -> str:
    """Cast an unquoted JSON integer to bigint; null on overflow or for any other type."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def as_unsigned(value: str, token: str) -> str:
    """Cast an unquoted JSON integer from 0 to 2^64-1 to decimal(20,0); null otherwise.

    `token` is the value's raw JSON text.
    """
    number = f"try_cast({value} AS decimal(20,0))"
    # Integers that overflow bigint are parsed as decimals. So is `1.0`, which must be rejected.
    return rf"""CASE
        WHEN {as_bigint(value)} >= 0 THEN {number}
        WHEN schema_of_variant({value}) LIKE 'DECIMAL%' AND {token} RLIKE r'^[0-9]+\z'
            AND {number} <= {2**64 - 1} THEN {number}
    END"""


def as_list(value: str) -> str:
    """Cast a JSON array to array<variant>; null for any other type."""
    return f"try_cast({value} AS array<variant>)"


def json_type(value: str) -> str:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN is_variant_null({value}) THEN 'null'
        WHEN try_cast({value} AS struct<>) IS NOT NULL THEN 'object'
        WHEN try_cast({value} AS array<struct<>>) IS NOT NULL THEN 'array'
        WHEN {is_string(value)} THEN 'string'
        WHEN schema_of_variant({value}) = 'BOOLEAN' THEN 'boolean'
        ELSE 'number'
    END"""


def needs_escaping(text: str) -> str:
    """Check conservatively whether variant parsing could alter numbers or sort keys incorrectly."""
    return rf"""({text} RLIKE r'{_LOSSY_NUMBER_PATTERN}'
        OR contains({text}, r'\u') OR octet_length({text}) != length({text}))"""


def parse_escaped_document(text: str) -> str:
    """Like `parse_document`, but escape numbers as strings and make keys sort by code point."""
    # Replace escaped backslashes first so that every backslash starts an escape sequence.
    text = rf"replace({text}, r'\\', r'\u005c')"
    for pattern, replacement in _ESCAPE_RULES:
        text = f"regexp_replace({text}, r'{pattern}', '{replacement}')"
    return let("marked", text, parse_document("marked"))


def to_compact_json(variants: str) -> str:
    """Serialise each variant in an array as compact JSON with sorted keys, undoing any escaping."""
    unquoted = f"""regexp_replace(text, '"{_ESCAPE_MARKER}n([^"]*)"', '$1')"""
    unescaped = f"replace(replace({unquoted}, '{_ESCAPE_MARKER}b', ''), '{_ESCAPE_MARKER}a', '{_ESCAPE_MARKER}')"
    json_strings = f"transform({variants}, element -> to_json(element))"
    return f"transform({json_strings}, text -> IF(contains(text, '{_ESCAPE_MARKER}'), {unescaped}, text))"
