"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

from admitlake.llm.conversations import repair, repair_conversations


def cheapest(turns):
    """Cost and edits by uniform-cost search over (cost, edits so far)."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = at, len(roles) > 1 or roles == "u", roles[-1:]
        if state in seen or not re.match("s?(ua)*u?$", roles):
            continue
        seen.add(state)
        steps = [("I", 3, 0, r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at].lower(), 3 * turns[at].isupper()
            steps.append(("D", 4, 1, ""))
            if role != "-":
                steps += [("K", fault, 1, role), *(("R", 3 + fault, 1, r) for r in "ua")]
        for edit, price, used, role in steps:
            heapq.heappush(queue, (cost + price, edits + edit, at + used, roles + role))


def test_repair_is_cheapest_and_first():
    pick = random.Random(5)
    for size in [*range(9)] * 60 + [31, 32, 33, 64, 65, 100] * 4:
        turns = "".join(pick.choice("uauauaUAsSxX-") for _ in range(size))
        assert repair(turns) == cheapest(turns), turns
    assert repair("ua" * 5000 + "u")[0] == 3


def test_conversations(spark):
    """The turns are made up for the test."""
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 5, "assistant", "Hello."), (1, 5, "assistant", "Hello."),
            (2, 3, "user", "And then"), (2, None, None, "What?"), (2, 4, "assistant", " \n"), (3, None, "user", None),
            (None, 1, "user", "Why?\n")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 4, "KKKD", digest("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (0, 1, 0, 1, 1, 12, "DDD", digest("")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Why?\n\nassistant:")),
    }
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    """One made-up conversation with more text than stays in memory; two user turns in a row get an answer between them."""
    turns = spark.range(40_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0 OR id = 501, 'user', 'assistant') AS role",
                                           "concat(id, repeat(' word', 100), '.') AS text")
    row = repair_conversations(turns).first()
    assert (row.cost, row.illegal, row.gaps, len(row.audit)) == (3, 2, 0, 40_000)
    lines = (f"{'assistant' if i % 2 else 'user'}:{i}{' word' * 100}." for i in range(40_000))
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
