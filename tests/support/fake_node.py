"""A stand-in for a node that needs no network. Its state is a folder, which all tasks can see."""

import json
import sys
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BODY_COLUMN_BY_METHOD = {
    "eth_getBlockByNumber": "block_body",
    "eth_getBlockReceipts": "receipts_body",
}


@dataclass(frozen=True)
class FakeNode:
    folder: Path

    def serve(self, *responses: dict, failures: int = 0) -> None:
        """Answer these heights from now on, but let the first `failures` calls of each time out."""
        self.folder.mkdir(exist_ok=True)
        for row in responses:
            answers = {
                "failures": failures,
                **{name: row[body] for name, body in _BODY_COLUMN_BY_METHOD.items()},
            }
            (self.folder / f"{row['requested_number']}.json").write_text(
                json.dumps(answers)
            )

    def calls(self, number: int, method: str = "eth_getBlockByNumber") -> int:
        tally = self.folder / f"{number}-{method}.calls"
        return tally.stat().st_size if tally.exists() else 0

    def connect(self) -> "FakeNode":
        return self

    def post(self, request_body: str) -> str:
        request = json.loads(request_body)
        method = request["method"]
        if method == "eth_blockNumber":
            heights = (int(path.stem) for path in self.folder.glob("*.json"))
            return json.dumps({"result": hex(max(heights))})
        number = int(request["params"][0], 16)
        with (self.folder / f"{number}-{method}.calls").open("a") as tally:
            tally.write(".")
        answers = json.loads((self.folder / f"{number}.json").read_text())
        if self.calls(number, method) <= answers["failures"]:
            raise TimeoutError("timed out")
        return answers[method]

    def close(self) -> None:
        pass
