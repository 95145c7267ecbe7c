"""A small synthetic dataset of boundary values and malformed records."""

import json
import random
from datetime import datetime

from blockmill.analytics.tokens import TRANSFER_TOPIC
from tests.support.chain import (
    ABSENT,
    EMPTY_BLOOM,
    U64_MAX,
    make_address,
    at,
    block,
    envelope,
    make_file_write,
    make_fork_response,
    make_landed_file_text,
    make_receipt,
    make_response,
    transaction,
    make_transfer_log,
    make_wire_block,
    make_wire_receipt,
    make_wire_transaction,
    word,
)

INT64_MAX = 2**63 - 1
BAD_BODIES = [
    "",
    " ",
    "<html>502</html>",
    "null",
    "[]",
    '"result"',
    '{"result":null}',
    '{"Result":[]}',
    '{"result":[]',
    '{"result":[]} x',
    '{"result":[]}{"result":[]}',
    '{"result":[]},1',
    '{"result":[]}]',
    '{"result":"0x1"}',
    '{"result":{}}',
    '{"result":[null]}',
    '{"error":{"code":-32000,"message":"no \\"result\\" \\u00e9"}}',
    '{"error":{"code":"1","message":2}}',
    '{"error":{"code":1.5}}',
    '{"error":"busy"}',
]


def _make_head_polls(rng: random.Random) -> list[dict]:
    """Build polls with a non-monotonic chain head, mixed with every kind of failed poll."""
    invalid_results = (
        None,
        7,
        "",
        "0x",
        " 0x5",
        "0X5",
        "+a",
        ["0x5"],
        hex(2**63),
        hex(2**64),
    )
    bodies = [envelope(hex(rng.randrange(12))) for _ in range(40)] + [
        envelope(hex(INT64_MAX))
    ]
    bodies += [
        *map(envelope, invalid_results),
        None,
        "<html>",
        envelope("0x5")[:-1],
        "[1]",
    ]
    rng.shuffle(bodies)
    return [
        {
            "poll_id": 1000 * index - 5000,
            "polled_at": at(7001 * index),
            "poll_body": body,
            "poll_error": "timed out" if index % 9 == 0 else None,
        }
        for index, body in enumerate(bodies)
    ]


def _make_poll_responses(rng: random.Random) -> list[dict]:
    faults = (
        {},
        {},
        {},
        {"block_error": "reset"},
        {"block_body": envelope(make_wire_block(99))},
    )
    return [
        {
            **make_fork_response(
                0, number, f"0x{number}-{poll_id}", "0xparent", f"0xt{number}"
            ),
            **rng.choice(faults),
            "poll_id": poll_id,
        }
        for number in range(14)
        for poll_id in rng.sample(range(-6000, 55_000, 500), 6)
    ]


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of the rows, and repeat one hot row to make up a third of the table."""
    skewed_rows = (
        rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) * 3 // 5)
    )
    rng.shuffle(skewed_rows)
    return skewed_rows


def _runs() -> list[dict]:
    settings = [
        ("0", "200"),
        ("+0010", "003"),
        ("11", None),
        ("0x5", "9"),
        (None, None),
        ("16380", "16400"),
        ("16000", "400"),
        ("5", "0"),
        ("", "1"),
        ("1 ", "1"),
        ("1\n", "1"),
        ("-0", "1"),
        ("\N{ARABIC-INDIC DIGIT ONE}", "1"),
        ("1", "1e1"),
        ("0" * 30 + "7", "2"),
        (str(INT64_MAX - 2), "2"),
        (str(INT64_MAX - 2), "3"),
        (str(INT64_MAX), "0"),
        ("9" * 19, "9" * 19),
        ("9" * 45, "1"),
    ]
    return [
        {
            "run_id": run_id,
            "started_at": at(run_id),
            "start_setting": start,
            "count_setting": count,
        }
        for run_id, (start, count) in enumerate(settings, start=1)
    ]


def _make_responses() -> list[dict]:
    logs = [None, "pruned", 1, [], {"b": {"z": 1, "a": [True, None]}, "a": 'é "x"\n'}]
    values = [
        "0x+A",
        "ff",
        "0x",
        "0X1",
        hex(U64_MAX),
        hex(2**64),
        hex(10**38),
        hex(2**256 - 1),
    ]
    values += [hex(2**256), "0x" + "0" * 80 + "1", "0x00"]
    block_changes = [
        {
            "baseFeePerGas": ABSENT,
            "withdrawals": [{"index": 1}],
            "uncles": ["0xu", "0xu"],
        },
        {"baseFeePerGas": None, "timestamp": hex(U64_MAX)},
        {"timestamp": hex(8210266876799)},
        {"timestamp": hex(8210266876800)},
        {"timestamp": hex(2**64 - 8334601228800)},
        {"number": "pending"},
        {"number": "0x1"},
        {"number": hex(INT64_MAX)},
        {"number": hex(2**63)},
        {"size": hex(2**64)},
        {"baseFeePerGas": 7},
        {"totalDifficulty": ABSENT},
        {"miner": None},
        {"uncles": [None]},
        {"uncles": "[]"},
        {"transactions": None},
        {"transactions": ["0xt"]},
    ]
    transaction_changes = [
        *({"value": value} for value in values),
        {"to": None, "blockNumber": "0x2"},
        {"to": ABSENT, "blockNumber": "0xfffff"},
        {"hash": "0xT1"},
        {"chainId": ABSENT},
        {"gas": 21000},
        {"to": {}},
        {"type": "0x+08000000000000000"},
    ]
    receipt_changes = [
        {"logs": logs, "status": "0x01"},
        {"status": "0x2", "blockNumber": "0x1"},
        {"status": "1", "blockNumber": "soon"},
        {"status": True},
        {"logs": None},
        {"logs": {}},
        {"contractAddress": 0},
    ]
    rows = [
        make_response(1, 1, "0xt1", "0xt2", "0xt1"),
        make_response(1, 2),
        make_response(1, 3, "0xt3"),
    ]

    def add_response(**kwargs) -> None:
        rows.append(make_response(1, len(rows) + 20, **kwargs))

    for changes in block_changes:
        add_response(block=make_wire_block(len(rows) + 20, **changes))
    for changes in transaction_changes:
        tx = make_wire_transaction(f"0xs{len(rows)}", len(rows) + 20, **changes)
        add_response(block=make_wire_block(len(rows) + 20, transactions=[tx]))
    for changes in receipt_changes:
        add_response(
            receipts=[make_wire_receipt(f"0xr{len(rows)}", len(rows) + 20, **changes)]
        )
    for body in [*BAD_BODIES, None]:
        add_response(
            block_body=body, receipts_error="timed out" if len(rows) % 3 == 0 else None
        )
        add_response(receipts_body=body)
    add_response(block_error="")
    add_response(receipts_body=f" \n{json.dumps({'result': []}, indent=1)}\r\n")
    return [
        *rows,
        make_fork_response(1, 11, "0xa", "0xb10", "0xf1", "0xf2", "0xf2"),
        make_fork_response(2, 11, "0xA", "0xb10", "0xf2", "0xf3"),
        make_response(3, 11, block_error="reset"),
        make_fork_response(4, 11, "0xa", "0xb10", "0xf1"),
        make_fork_response(99, 11, "0xa", "0xb10"),
        make_response(2, 12, "0xt3"),
        make_response(2, 13),
        make_response(2, 70),
        make_response(3, 71, block_body=""),
        make_response(99, INT64_MAX, block_body=""),
    ]


def _make_file_writes(high_water_mark: datetime) -> list[dict]:
    header = block(2_000_000, datetime=at(10**8))
    tx = transaction("0xn1", datetime=at(10**8))
    receipt = make_receipt("0xn1", 10_000, datetime=at(10**8))
    valid_text = make_landed_file_text(header)
    timestamps = (None, 5, "2024-03-01", "2024-02-30T00:00:00Z", "1969-12-31T23:59:59Z")
    texts_by_entity = {
        "blocks": [
            *(
                None,
                "",
                " ",
                "[]",
                "null",
                "{}",
                valid_text[:-1],
                valid_text + "x",
                f"{valid_text}\n{valid_text}",
            ),
            make_landed_file_text(
                block(9_999, datetime=high_water_mark), indent=None, extra={"a": 1}
            ),
            make_landed_file_text(block(5), number=3_000_000, gas_used=U64_MAX),
            make_landed_file_text(header, number=INT64_MAX),
            make_landed_file_text(header, number=2**63),
            make_landed_file_text(header, number=None, uncles=ABSENT),
            make_landed_file_text(header, hash=ABSENT),
            make_landed_file_text(header, uncles=[1]),
            make_landed_file_text(header, uncles=[None]),
            make_landed_file_text(header, miner=5),
        ],
        "transactions": [
            *(
                make_landed_file_text(tx, value=value)
                for value in (U64_MAX, 2**63, 2**64, -1, 1.0, "1")
            ),
            *(
                make_landed_file_text(tx, datetime=timestamp)
                for timestamp in timestamps
            ),
            make_landed_file_text(
                transaction("0xt0", 5_000_000), to=ABSENT, gas=ABSENT
            ),
        ],
        "receipts": [
            make_landed_file_text(
                receipt, logs=[None, "x", {"b": 1, "a": {"d": "é", "c": []}}]
            ),
            make_landed_file_text(receipt, logs=ABSENT, block_number=ABSENT),
            make_landed_file_text(receipt, logs={}),
            make_landed_file_text(receipt, status=1),
            make_landed_file_text(receipt, transaction_hash="0xt0"),
        ],
    }
    writes = [
        (f"{entity}/{index}.json", text)
        for entity, entity_texts in texts_by_entity.items()
        for index, text in enumerate(entity_texts)
    ]
    unmatched_paths = [
        "Blocks/a.json",
        "blocks/a.JSON",
        "blocks/old/a.json",
        "blocks/a.json\n",
        "a.json",
    ]
    writes += [
        (path, valid_text)
        for path in [*unmatched_paths, "blocks/.json", "blocks/a copy.json"]
    ]
    writes += [
        ("blocks/mended.json", "{"),
        ("blocks/mended.json", make_landed_file_text(block(77))),
    ]
    writes += [
        ("blocks/spoilt.json", make_landed_file_text(block(78))),
        ("blocks/spoilt.json", "{"),
    ]
    return [make_file_write(write_id, *write) for write_id, write in enumerate(writes)]


def _make_genesis_balances() -> list[dict]:
    balances = {
        make_address(0xA)[2:]: hex(10**27),
        make_address(0xA)[2:].upper(): "+ff",
        make_address(0xB)[2:]: "0xzz",
        make_address(0xC)[2:]: hex(10**38 - 1),
        make_address(0xD)[2:]: hex(2**300),
        make_address(0x100)[2:]: "0x0",
        make_address(0xFFFF)[2:]: "0x1",
    }
    return [
        {"address": address, "balance": balance}
        for address, balance in balances.items()
    ]


def _make_blocks(rng: random.Random) -> list[dict]:
    heights = [
        *range(30),
        *range(32, 36),
        *range(2**18 - 25, 2**18 + 4),
        INT64_MAX - 1,
        INT64_MAX,
    ]
    rows = [
        block(number, datetime=at(index * 30_000))
        for index, number in enumerate(heights)
    ]
    for index in range(25):
        parent = rng.choice([row for row in rows if row["number"] < 40])
        fork_fields = {"hash": f"0xf{index}", "parent_hash": parent["hash"]}
        timestamp = at(rng.randrange(3) * 450_000)
        rows.append(
            block(
                parent["number"] + rng.choice([1, 1, 1, 2]),
                **fork_fields,
                datetime=timestamp,
            )
        )
    for row in rows:
        row["base_fee_per_gas"] = rng.choice([None, 0, 7, 7, 12, 12, U64_MAX])
        row["gas_limit"] = 0 if row["number"] > 2**19 else 30_000_000
        row["gas_used"] = rng.choice([0, 21_000, 42_000, U64_MAX])
        row["logs_bloom"] = rng.choice([EMPTY_BLOOM, EMPTY_BLOOM[:-2] + "Af", "0x0"])
    return rows


def _make_transactions_and_receipts(
    rng: random.Random, blocks: list[dict]
) -> tuple[list[dict], list[dict]]:
    def pick_address() -> str:
        address = make_address(rng.choice([0xE, *rng.sample(range(0xA, 0x20), 2)]))
        return address if rng.random() < 0.7 else "0x" + address[2:].upper()

    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    transactions, receipts = [], []
    for index in range(400):
        tx_block = rng.choice([blocks[7], *rng.sample(blocks, 2)])
        tx_hash = f"0xt{index}"
        tx_block["transaction_hashes"] += maybe_replace(
            [tx_hash], [], [tx_hash, tx_hash], [tx_hash, "0xgone"]
        )
        offset = int((tx_block["datetime"] - at(0)).total_seconds()) + rng.choice(
            [0, 0, 60, 121]
        )
        common_fields = {
            "block_hash": maybe_replace(tx_block["hash"], "0xunknown"),
            "block_number": maybe_replace(tx_block["number"], 0, 31),
            "transaction_index": rng.randrange(4),
            "from_address": pick_address(),
            "to_address": maybe_replace(pick_address(), None),
            "datetime": at(offset),
            "_invocation_id": maybe_replace("load-0", "LOAD-0"),
        }
        tx_fields = {
            "nonce": maybe_replace(rng.randrange(25), U64_MAX, 2**63),
            "chain_id": maybe_replace(1, 2),
            "value": rng.choice([0, 1, U64_MAX]),
            "input": rng.choice(
                ["0x", "", "0xA9059cbb00", "0xa9059cbb", "0xa9059cb", "abc"]
            ),
        }
        # Limit fees over 38 digits to one sender so that the other balances remain comparable.
        is_overflow_sender = common_fields["from_address"].lower() == make_address(0x1F)
        receipt_fields = {
            "status": rng.random() < 0.8,
            "gas_used": (
                U64_MAX
                if is_overflow_sender
                else maybe_replace(rng.choice([21_000, 30_000]), 0, U64_MAX)
            ),
            "effective_gas_price": rng.choice(
                [3 * 10**18, U64_MAX] if is_overflow_sender else [0, 10, 15]
            ),
            "cumulative_gas_used": rng.choice([21_000, 42_000, 51_000]),
            "contract_address": (
                maybe_replace(None, pick_address())
                if common_fields["to_address"]
                else pick_address()
            ),
            "logs_bloom": maybe_replace(
                rng.choice([EMPTY_BLOOM[:-2] + "a0", EMPTY_BLOOM[:-1] + "F"]), "0x"
            ),
            "logs": [_make_random_log(rng) for _ in range(rng.randrange(4))],
            "block_hash": maybe_replace(common_fields["block_hash"], "0xb1"),
            "datetime": at(offset + maybe_replace(0, 3_600, -3_600, 3_601, -2 * 10**9)),
        }
        transactions += maybe_replace(
            [transaction(tx_hash, **common_fields, **tx_fields)], []
        )
        receipts += maybe_replace(
            [make_receipt(tx_hash, **{**common_fields, **receipt_fields})], []
        )
    # Add a long chain of payments from a funded account, and an unreachable cycle.
    edges = [(0x100 + hop, 0x101 + hop) for hop in range(12)] + [
        (0x300, 0x301),
        (0x301, 0x300),
    ]
    for index, (payer, payee) in enumerate(edges):
        address_fields = {
            "from_address": make_address(payer),
            "to_address": make_address(payee),
        }
        transactions.append(
            transaction(f"0xp{index}", 31, transaction_index=index, **address_fields)
        )
        receipts.append(
            make_receipt(f"0xp{index}", 31, transaction_index=index, **address_fields)
        )
    return transactions, receipts


def _make_random_log(rng: random.Random) -> str:
    source = rng.choice([0, 0xA, 0xB, 0xC])
    target = rng.choice([0, 0xA, 0xB, 2**200 + 0xC])
    amount = rng.choice([0, 1, 10**38 - 1, 10**38, 2**256 - 1, rng.getrandbits(256)])
    uppercase_topics = [
        "0x" + topic[2:].upper()
        for topic in (TRANSFER_TOPIC, word(source), word(target))
    ]
    faults = [
        {"removed": True},
        {"removed": "true", "logIndex": hex(INT64_MAX)},
        {"data": word(amount)[:-1], "logIndex": hex(2**63)},
        {"address": 5, "logIndex": 5},
        {"topics": ABSENT, "logIndex": "0x"},
        {"topics": [TRANSFER_TOPIC, word(1), None]},
        {"topics": [TRANSFER_TOPIC, word(1), "0x1"]},
        {"topics": uppercase_topics, "address": "0xSmall", "data": word(amount % 3)},
    ]
    return rng.choice(
        [
            make_transfer_log(source, target, amount),
            make_transfer_log(source, target, rng.randrange(40), unique=True),
            make_transfer_log(source, target, amount, **rng.choice(faults)),
            rng.choice(["null", '"pruned"', "[]", "{}", '{"address":"0xA"']),
        ]
    )
