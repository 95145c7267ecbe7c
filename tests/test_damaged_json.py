"""Fuzz JSON parsing against a strict Python reference parser. All corruption is synthetic."""

import json
import random
import re

from blockmill.entities import BLOCKS, ENTITIES, RECEIPTS
from blockmill.ingest.responses import parse_responses, rejects
from blockmill.sources.files import parse_files
from tests.support import chain
from tests.support.strict_json import classify_call_failure, classify_file_error

JSON_FRAGMENTS = [
    *'{}[]",:\\ \n\t01-.ex',
    "",
    "null",
    "NaN",
    "'",
    "//",
    '"}]}',
    ',{"_seal":"1"}',
]
REPLACEMENT_VALUES = [
    None,
    True,
    0,
    -1,
    1.5,
    2**63,
    2**64,
    "",
    "1",
    "true",
    hex(2**63),
    [],
    ["0x"],
    [1],
    {},
]


def corrupt_json(rng: random.Random, text: str) -> str:
    """Return the JSON with a few characters edited, or one field changed, duplicated or dropped."""
    if rng.random() < 0.4:
        position = rng.choice([0, len(text), *rng.sample(range(len(text)), 4)])
        return (
            text[:position]
            + rng.choice(JSON_FRAGMENTS)
            + text[position + rng.choice([0, 1, 5]) :]
        )
    if rng.random() < 0.2:
        key = rng.choice(list(re.finditer(r'"\w+":', text)))
        duplicate_field = f"{key[0]}{json.dumps(rng.choice(REPLACEMENT_VALUES))},"
        return text[: key.start()] + duplicate_field + text[key.start() :]
    objects = []
    root = json.loads(text, object_hook=lambda obj: objects.append(obj) or obj)
    target = rng.choice(objects)
    key = rng.choice(list(target))
    if rng.random() < 0.2:
        del target[key]
    else:
        target[key] = rng.choice(REPLACEMENT_VALUES)
    return json.dumps(root)


def test_corrupted_responses_are_rejected_with_correct_reason(spark):
    rng = random.Random(1)
    receipt = chain.make_wire_receipt(
        "0xt1", logs=[json.loads(chain.make_transfer_log(1, 2, 3))]
    )
    rows, expected = [], {}
    for run_id in range(4000):
        entity, body_column = rng.choice(
            [(BLOCKS, "block_body"), (RECEIPTS, "receipts_body")]
        )
        row = chain.make_response(run_id, 1, "0xt1", "0xt2", receipts=[receipt] * 2)
        rows.append({**row, body_column: corrupt_json(rng, row[body_column])})
        expected[run_id] = classify_call_failure(entity, rows[-1][body_column])
    parsed_df = parse_responses(chain.make_dataframe(spark, "rpc_responses", rows))
    assert len(set(expected.values())) == 5
    assert dict(parsed_df.select("run_id", "reason").collect()) == expected
    rows_with_faults = (
        rejects(parsed_df)
        .filter("size(faults) > 0")
        .select("run_id", "reason")
        .collect()
    )
    assert dict(rows_with_faults) == {
        run: reason for run, reason in expected.items() if reason == "bad_record"
    }


def test_corrupted_files_are_rejected_with_correct_reason(spark):
    rng = random.Random(2)
    receipt = chain.make_receipt("0xt1", logs=[chain.make_transfer_log(1, 2, 3)])
    samples = [chain.block(1, uncles=["0xu"]), chain.transaction("0xt1"), receipt]
    rows, expected = [], {}
    for write_id in range(4000):
        entity, sample = rng.choice(list(zip(ENTITIES, samples, strict=True)))
        text = corrupt_json(rng, chain.make_landed_file_text(sample))
        rows.append(chain.make_file_write(write_id, f"{entity.name}/a.json", text))
        expected[write_id] = classify_file_error(entity, text)
    parsed_df = parse_files(chain.make_dataframe(spark, "landing_files", rows))
    assert len(set(expected.values())) == 6
    assert dict(parsed_df.select("write_id", "problem").collect()) == expected


def test_integer_fields_reject_float_literals_of_any_magnitude(spark):
    validity_by_token = {
        "5.0": False,
        "10000000000000000000.0": False,
        "1e19": False,
        str(10**19): True,
    }
    template = chain.make_landed_file_text(chain.transaction("0xt1"), value="?")
    rows = [
        chain.make_file_write(n, "transactions/a.json", template.replace('"?"', token))
        for n, token in enumerate(validity_by_token)
    ]
    parsed_rows = (
        parse_files(chain.make_dataframe(spark, "landing_files", rows))
        .orderBy("write_id")
        .collect()
    )
    assert [row.problem for row in parsed_rows] == [
        None if valid else "wrong_type" for valid in validity_by_token.values()
    ]
