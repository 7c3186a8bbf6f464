"""Repairs of conversations against a search over all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest

from scanflow.llm import conversations
from scanflow.llm.conversations import (
    cheapest_repair, conversation_digests, digest_repairs, repair_conversations, repaired_turns)

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def every_repair(roles: str, faults: str, most_inserts: int) -> tuple[int, str]:
    """Cheapest edits by trying all: each turn kept, given a role or deleted, and roles inserted anywhere."""
    best = None
    for edits in itertools.product("KRD", repeat=len(roles)):
        if any(e != "D" and f in "bd" for e, f in zip(edits, faults)):
            continue
        kept = sum({"K": 0, "R": 3, "D": 4}[e] + 3 * (e != "D" and f == "t") for e, f in zip(edits, faults))
        for gaps in itertools.combinations_with_replacement(range(len(roles) + 1), most_inserts):
            for n in range(most_inserts + 1):
                audit = "".join("I" * gaps[:n].count(i) + e for i, e in enumerate([*edits, ""]))
                for given in itertools.product("ua", repeat=audit.count("I") + audit.count("R")):
                    new, old = iter(given), iter(roles)
                    result = "".join(next(new) if e == "I" else (next(old), next(new))[1] if e == "R"
                                     else next(old) if e == "K" else next(old) * 0 for e in audit)
                    if re.fullmatch("(s?(ua)+)?", result):
                        best = min(best or (10**9, ""), (kept + 3 * n, audit))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_repairs_are_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    for _ in range(12):
        n = int(rng.integers(0, 5))
        roles, faults = ("".join(rng.choice(list(letters), n)) for letters in ("suuaax", "....tbd"))
        assert cheapest_repair(roles, faults) == every_repair(roles, faults, 2)


def test_long_conversations_are_joined_from_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    for n in (65, 200, 700):
        roles, faults = ("".join(rng.choice(list(letters), n)) for letters in ("suuaax", "....tbd"))
        joined = cheapest_repair(roles, faults)
        with monkeypatch.context() as patch:
            patch.setattr(conversations, "BLOCK_TURNS", 1000)
            assert cheapest_repair(roles, faults) == joined


@pytest.fixture(scope="module")
def turns(spark):
    # An extra column has the name of a result column; one conversation is long, one has only blank turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "And"),
            (2, None, None, None), (2, None, "user", " \t"), (3, 2, "assistant", "First."), (3, 0, "system", "Be kind."),
            (3, 1, "tool", "é\n"), (4, 7, "user", "Why? "), (4, 7, "user", "Why? ")]
    rows += [(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(300) if i != 150]
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(5)


def test_repairs_and_their_turns(turns):
    repairs = repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (2, 0, 1, 1, 1, 8, "KKDD")
    assert found[2] == (0, 2, 0, 0, 1, 8, "DD")
    assert found[3] == (0, 0, 0, 1, 2, 6, "KRK")
    assert found[4] == (0, 0, 1, 0, 1, 7, "KDI")
    assert found[5] == (1, 0, 0, 0, 1, 3, "K" * 150 + "I" + "K" * 149)
    texts: dict[int, list[str]] = {i: [] for i in range(1, 6)}
    for r in repaired_turns(turns, repairs).orderBy("conv_id", "turn").collect():
        assert r.turn == len(texts[r.conv_id])
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert texts[1] == ["user:Hi.", "assistant:Yes!"] and texts[2] == []
    assert texts[3] == ["system:Be kind.", "user:é\n", "assistant:First."]
    assert texts[4] == ["user:Why? ", "assistant:"] and texts[5][150] == "user:" and len(texts[5]) == 300
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(turns, repairs).collect()}
    assert digests == {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}


def test_no_turns(turns):
    assert digest_repairs(turns.limit(0)).count() == 0
