"""Reading notes with a stand-in for the model, which counts its calls.  All rows are made up for the tests."""

from __future__ import annotations

import json
import os
from dockflow.operators.model_calls import Request
from tests.test_scans import answer, table

PARTIES = [("F1 : ACME", "FOURNISSEUR"), ("F2 : BOLT", "FOURNISSEUR"), ("C1 : SHOP", "CLIENT")]
#: What the stand-in answers about each note, by what the call sends along.
ANSWERS = {
    "settled": {"none": answer("ab-100", "acme"), "parties": answer("x", "bolt"), "numbers": answer("y", "bolt")},
    "party list": {"none": answer("1", "?"), "parties": answer("2", "bolt"), "numbers": answer("3", "acme")},
    "numbers": {"none": answer("77", "acme"), "parties": answer("2", "bolt"), "numbers": answer("AB-100", "acme")},
    "all three": {"none": answer("77", "?"), "parties": answer("78", "acme"), "numbers": answer("79", "acme")},
    "numbers, then list": {"none": answer("77", "acme"), "numbers": answer("5", "?"), "parties": answer("6", "?")},
    "never known": {"none": answer("77", "?"), "parties": answer("78", "?"), "numbers": answer("79", "acme")},
    "fails late": {"none": answer("77", "?"), "numbers": answer("79", "acme")},
    "fails": {},
}


class StandIn:
    """Notes each call in a file of its own, as calls are made in other processes."""

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder)

    def __call__(self, request: Request) -> str:
        name = f"{len(os.listdir(self.folder))}-{os.getpid()}-{id(request)}-{request.context}"
        with open(os.path.join(self.folder, name), "w") as file:
            json.dump([request.id_bl, request.context, [page.decode() for page in request.pages], request.lines], file)
        return ANSWERS[request.id_bl][request.context]

    def calls(self) -> list[list]:
        return [json.load(open(os.path.join(self.folder, name))) for name in os.listdir(self.folder)]


def test_the_prompt_names_what_is_known():
    request = Request("n1", "VENTE", [], "parties", ["C1 : SHOP"])
    assert request.prompt().endswith("one of these:\nC1 : SHOP") and "customer" in request.prompt()
    assert "one of these" not in Request("n1", "ACHAT", [], "none", []).prompt()
