"""Decoding of JSON-RPC hex quantities.

A valid quantity is an optional lower-case `0x`, an optional `+`, then hex digits of either case
and nothing else. Spark's `conv` is far more lenient, so its input is validated with a regex first.
"""

_PREFIX = r"^(?:0x)?\+?"
_DIGIT = "[0-9a-fA-F]"

# Block timestamps outside this range (about 262,000 years either way) default to the epoch.
MIN_EPOCH_SECONDS = -8334601228800
MAX_EPOCH_SECONDS = 8210266876799


def is_quantity(text: str) -> str:
    """Check whether the text is a valid quantity of any size."""
    return rf"({text} RLIKE r'{_PREFIX}{_DIGIT}+\z')"


def is_hex_data(text: str, num_digits: int) -> str:
    """Check whether the text is `0x` followed by exactly `num_digits` hex digits."""
    return rf"({text} RLIKE r'^0x{_DIGIT}{{{num_digits}}}\z')"


def overflows_bigint(text: str) -> str:
    """Check whether the quantity is from 2^63 to 2^64-1: decodable, but too large for a bigint."""
    pattern = rf"{_PREFIX}0*[89a-fA-F]{_DIGIT}{{15}}\z"
    return f"(octet_length({text}) >= 16 AND {text} RLIKE r'{pattern}')"


def hex_digits(text: str, bits: int) -> str:
    """Extract the digits of a valid quantity below 2^bits, without leading zeros; otherwise ''."""
    return rf"regexp_extract({text}, r'{_PREFIX}0*({_DIGIT}{{1,{bits // 4}}})\z', 1)"


def _digits_64(text: str, zero_if_invalid: bool) -> str:
    digits = hex_digits(text, 64)
    return f"concat('0', {digits})" if zero_if_invalid else digits


def to_unsigned(text: str, zero_if_invalid: bool = True) -> str:
    """Decode the quantity as decimal(20,0).

    Invalid text and values of 2^64 or more become 0, or null if `zero_if_invalid` is false.
    """
    return f"CAST(conv({_digits_64(text, zero_if_invalid)}, 16, 10) AS decimal(20,0))"


def to_signed(text: str, zero_if_invalid: bool = True) -> str:
    """Decode the same 64 bits as `to_unsigned`, interpreted as a two's complement bigint."""
    return f"CAST(conv({_digits_64(text, zero_if_invalid)}, 16, -10) AS bigint)"


def to_boolean(text: str) -> str:
    """Decode the quantity as a boolean that is true only for a value of 1."""
    return f"({to_signed(text)} = 1)"


def to_timestamp(text: str) -> str:
    """Decode signed epoch seconds as a timestamp, defaulting to the epoch if out of range."""
    seconds = to_signed(text)
    in_range = f"{seconds} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"
    return f"timestamp_seconds(IF(NOT ({in_range}), 0, {seconds}))"


def from_number(number: str) -> str:
    """Encode a non-negative bigint as a hex quantity: `0x` and unpadded lower-case digits."""
    return f"concat('0x', lower(hex({number})))"
