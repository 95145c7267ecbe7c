"""Exact arithmetic on amounts.

Coin amounts are decimal(38,0) and overflow to null beyond 38 digits. Token amounts have 256 bits,
so they are split into limbs: each limb can be summed independently with a standard aggregate, and
carries are only propagated when the result is formatted.
"""

from collections.abc import Sequence

AMOUNT = "decimal(38,0)"

LIMBS = ("_limb4", "_limb3", "_limb2", "_limb1", "_limb0")
_LIMB_DIGITS = 13
_LIMB_BASE = 16**_LIMB_DIGITS

# Large numbers are formatted in 18-digit groups. Six groups fit the sum of 2^100 256-bit amounts.
_GROUP_COUNT = 6
_GROUP_DIGITS = 18
_GROUP_BASE = 10**_GROUP_DIGITS


def product(left: str, right: str) -> str:
    """Multiply two integral decimals, returning null if the result exceeds 38 digits."""
    return f"CAST(try_multiply({left}, {right}) AS {AMOUNT})"


def total(value: str) -> str:
    """Sum 64-bit values across rows, returning 0 if there are none."""
    return f"coalesce(sum(CAST({value} AS {AMOUNT})), 0)"


def sum_or_null(value: str, over: str = "") -> str:
    """Sum values, optionally `over` a window; null if any is null or the sum exceeds 38 digits."""
    return f"IF(bool_and({value} IS NOT NULL) {over}, try_sum({value}) {over}, NULL)"


def split_limbs(hex_digits: str) -> dict[str, str]:
    """Split up to 64 hex digits into the bigint columns named in `LIMBS`."""
    padded = f"lpad({hex_digits}, {len(LIMBS) * _LIMB_DIGITS}, '0')"
    return {
        name: f"bigint(conv(substr({padded}, {1 + index * _LIMB_DIGITS}, {_LIMB_DIGITS}), 16, 10))"
        for index, name in enumerate(LIMBS)
    }


def limbs_to_amount(limbs: Sequence[str] = LIMBS) -> str:
    """Combine limbs into a decimal(38,0), returning null if any step exceeds 38 digits."""
    value = f"CAST({limbs[0]} AS {AMOUNT})"
    for limb in limbs[1:]:
        value = f"try_add(try_multiply({value}, {_LIMB_BASE}), {limb})"
    return value


def limbs_to_decimal_string(limbs: Sequence[str] = LIMBS) -> str:
    """Format limbs, or signed sums of limbs, as an exact decimal string."""
    limb_array = f"CAST(array({', '.join(limbs)}) AS array<{AMOUNT}>)"
    negated = f"transform({limb_array}, limb -> -limb)"
    return f"""coalesce(
        CAST({limbs_to_amount(limbs)} AS string),
        {_to_digits_if_non_negative(limb_array)},
        concat('-', {_to_digits_if_non_negative(negated)}))"""


def _to_digits_if_non_negative(limb_array: str) -> str:
    """Format a limb array as a decimal string, returning null if its value is negative.

    Applies Horner's rule to digit groups stored least significant first, in ten's complement.
    """
    step = f"(CAST(digits AS {AMOUNT}) * {_LIMB_BASE} + state.carry)"
    remainder = f"pmod({step}, {_GROUP_BASE})"
    shift_and_add = f"""aggregate(
        groups,
        named_struct('carry', limb, 'done', CAST(array() AS array<bigint>)),
        (state, digits) -> named_struct(
            'carry', CAST(({step} - {remainder}) / {_GROUP_BASE} AS {AMOUNT}),
            'done', array_append(state.done, CAST({remainder} AS bigint))),
        state -> state.done)"""
    padded = f"transform(reverse(groups), digits -> lpad(digits, {_GROUP_DIGITS}, '0'))"
    return f"""aggregate(
        {limb_array},
        array_repeat(0L, {_GROUP_COUNT}),
        (groups, limb) -> {shift_and_add},
        groups -> IF(
            element_at(groups, -1) < {_GROUP_BASE // 2},
            regexp_replace(array_join({padded}, ''), '^0+(?=.)', ''),
            NULL))"""
