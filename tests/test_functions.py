"""Test column expressions against Python reference results. Malformed inputs are synthetic."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blockmill.functions import amounts, documents, quantities, times
from blockmill.operators.frames import compute_once, summarise
from tests.support.chain import U64_MAX, make_dataframe

FEW_EXAMPLES = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)


def evaluate_expression(spark, expression: str, inputs) -> dict:
    df = make_dataframe(spark, "text string", [(text,) for text in inputs])
    return dict(df.selectExpr("text", expression).collect())


def test_quantities_decode_to_uint64_or_zero(spark):
    expected = {
        **{
            "0x0": 0,
            "0x1": 1,
            "0xa": 10,
            "0xff": 255,
            "ff": 255,
            "0xFF": 255,
            "0x+ff": 255,
        },
        **{
            "0x" + "0" * 19 + "1": 1,
            "0x8AC7230489E80000": 10**19,
            hex(U64_MAX): U64_MAX,
        },
        **dict.fromkeys(
            ["invalid", "0x", "", "0X1f", "+0xff", "-1", "12zz", " ff", "ff\n"], 0
        ),
        **{hex(2**64): 0, hex(10**27): 0, None: None},
    }
    assert (
        evaluate_expression(spark, quantities.to_unsigned("text"), expected) == expected
    )


def test_strict_decoding_returns_null_for_invalid_quantities(spark):
    expected = {"0x0": 0, "0x": None, hex(2**64): None, None: None}
    expression = quantities.to_unsigned("text", zero_if_invalid=False)
    assert evaluate_expression(spark, expression, expected) == expected


@FEW_EXAMPLES
@given(st.lists(st.text("0x+fF1 X", max_size=20), min_size=50))
def test_quantity_decoding_matches_reference_grammar(spark, inputs):
    def decode_quantity(text: str) -> int:
        match = re.fullmatch(r"(?:0x)?\+?([0-9a-fA-F]+)", text)
        return int(match[1], 16) if match and int(match[1], 16) <= U64_MAX else 0

    expected = {text: decode_quantity(text) for text in inputs}
    assert (
        evaluate_expression(spark, quantities.to_unsigned("text"), inputs) == expected
    )


@FEW_EXAMPLES
@given(st.lists(st.integers(0, 2**63 - 1), min_size=20))
def test_heights_are_encoded_without_padding(spark, heights):
    encoded = evaluate_expression(
        spark, quantities.from_number("bigint(text)"), map(str, heights)
    )
    assert encoded == {str(height): hex(height) for height in heights}


def test_to_boolean_is_true_only_for_one(spark):
    expected = {
        "0x1": True,
        "0x01": True,
        "1": True,
        "0x0": False,
        "0x2": False,
        "invalid": False,
    }
    assert (
        evaluate_expression(spark, quantities.to_boolean("text"), expected) == expected
    )


def test_timestamps_wrap_to_int64_and_fall_back_to_epoch(spark):
    expected = {
        "0x60000000": 1_610_612_736,
        "invalid": 0,
        hex(2**63 - 1): 0,
        hex(U64_MAX): -1,
        hex(quantities.MAX_EPOCH_SECONDS): quantities.MAX_EPOCH_SECONDS,
        hex(quantities.MAX_EPOCH_SECONDS + 1): 0,
        hex(2**64 + quantities.MIN_EPOCH_SECONDS): quantities.MIN_EPOCH_SECONDS,
        hex(2**64 + quantities.MIN_EPOCH_SECONDS - 1): 0,
    }
    assert (
        evaluate_expression(
            spark, f"unix_seconds({quantities.to_timestamp('text')})", expected
        )
        == expected
    )


def test_parse_document_requires_exactly_one_json_value(spark):
    malformed = [
        "",
        " ",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "1,2]",
        "{'a':1}",
        '{"a":1,}',
        "NaN",
        None,
    ]
    expected = {
        **{
            " {}\n": "object",
            '{"a":1,"a":2}': "object",
            "[1,{}]": "array",
            "[]": "array",
        },
        **{
            "null": "null",
            '"1"': "string",
            "1": "number",
            "1.5e300": "number",
            "true": "boolean",
        },
        **dict.fromkeys(malformed),
    }
    expression = documents.json_type(
        documents.get_field(documents.parse_document("text"))
    )
    assert evaluate_expression(spark, expression, expected) == expected


def test_as_unsigned_accepts_only_uint64_integer_literals(spark):
    expected = {
        **{
            str(number): number
            for number in (0, 100, 2**63 - 1, 2**63, 10**19, U64_MAX)
        },
        **dict.fromkeys(
            [str(2**64), "-1", "1.0", "1e3", '"1"', "true", "null", "9" * 50]
        ),
    }
    assert (
        evaluate_expression(
            spark, documents.as_unsigned("parse_json(text)", "text"), expected
        )
        == expected
    )


def test_logs_serialise_to_compact_json_with_sorted_keys(spark):
    logs = [{"b": [{"z": None, "a": 1}], "a": 'é "q"\n'}, None, "text", 2**70, [True]]
    text = json.dumps(logs, indent=2)
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    expression = documents.to_compact_json(documents.as_list("parse_json(text)"))
    assert evaluate_expression(spark, expression, [text])[text] == [
        json.dumps(log, **json_options) for log in logs
    ]


def test_date_truncation_uses_utc_before_and_after_epoch(spark):
    timestamp = "timestamp_seconds(bigint(text))"
    parts = (
        times.utc_day(timestamp),
        times.utc_week(timestamp),
        f"unix_seconds({times.utc_hour(timestamp)})",
    )
    assert evaluate_expression(
        spark, f"concat_ws(' ', {', '.join(parts)})", ["-1", "345600", "345599"]
    ) == {
        "-1": "1969-12-31 1969-12-29 -3600",
        "345599": "1970-01-04 1969-12-29 342000",
        "345600": "1970-01-05 1970-01-05 345600",
    }


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.integers(0, 15),
            st.sampled_from([1, -1]),
            st.integers(0, 2**256 - 1)
            | st.sampled_from([0, 10**38 - 1, 10**38, 2**256 - 1]),
        ),
        min_size=30,
    )
)
def test_signed_sums_of_256_bit_amounts_are_exact(spark, terms):
    hex_rows = [(account, sign, f"{amount:x}") for account, sign, amount in terms]
    df = make_dataframe(spark, "account int, sign int, digits string", hex_rows)
    totals_df = summarise(
        compute_once(df, **amounts.split_limbs("digits")),
        ["account"],
        **{limb: amounts.total(f"sign * {limb}") for limb in amounts.LIMBS},
    )
    assert dict(
        totals_df.selectExpr("account", amounts.limbs_to_decimal_string()).collect()
    ) == {
        account: str(
            sum(sign * amount for owner, sign, amount in terms if owner == account)
        )
        for account, _, _ in terms
    }


def test_amounts_exceeding_38_digits_overflow_to_null(spark):
    squared = amounts.product("text::decimal(20,0)", "text::decimal(20,0)")
    assert evaluate_expression(spark, squared, [str(10**19 - 1), str(10**19)]) == {
        str(10**19 - 1): (10**19 - 1) ** 2,
        str(10**19): None,
    }
    terms = [(1, 10**38 - 1), (1, 1), (2, 5), (2, None), (3, 5), (3, 6)]
    df = make_dataframe(spark, "account int, amount decimal(38,0)", terms)
    totals_df = summarise(df, ["account"], total=amounts.sum_or_null("amount"))
    assert dict(totals_df.collect()) == {1: None, 2: None, 3: 11}
