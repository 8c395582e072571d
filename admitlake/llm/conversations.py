"""Repair of conversations whose turns were lost, repeated, emptied or given to the wrong speaker.

A repaired conversation may open with one system turn and then alternates between user
and assistant, ending with the assistant. Of all edits that lead there the cheapest are
taken, and among these the ones whose initials come first in ASCII order:

* ``K`` keep a turn (0),
* ``R`` give it to the user or the assistant (3),
* ``D`` delete it (4; the only choice for a blank or repeated turn),
* ``I`` insert an empty user or assistant turn (3).

A turn that stays although its text breaks off costs 3 more.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_package

KEEP, CHANGE_ROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3

# What a conversation may continue with, by the role initial it has reached ("" at the start).
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")

# A turn is one letter: its role initial (or "x") if it is whole, the capital if its text
# breaks off, "-" if it has to go.
MUST_GO = "-"

BLOCK = 32
SPOOL_BYTES = 8 << 20
WHITE_SPACE = " \t\n\v\f\r"

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def moves(turn: str, last: str) -> list[tuple[str, int, int, str]]:
    """The edits possible before ``turn`` ("" after the last one), in ASCII order: initial, cost, turns used, role reached."""
    broken = BROKEN_OFF if turn.isupper() else 0
    spoken = NEXT[last][-1]  # the only role that an inserted or reassigned turn may have here
    found = []
    if turn:
        found.append(("D", DELETE, 1, last))
    found.append(("I", INSERT, 0, spoken))
    if turn and turn != MUST_GO:
        if turn.lower() in NEXT[last]:
            found.append(("K", KEEP + broken, 1, turn.lower()))
        found.append(("R", CHANGE_ROLE + broken, 1, spoken))
    return found


def least_cost(turn: str) -> int:
    """What a turn costs at least, wherever it stands."""
    if turn == MUST_GO:
        return DELETE
    return min(DELETE, (BROKEN_OFF if turn.isupper() else 0) + (CHANGE_ROLE if turn.lower() == "x" else KEEP))


def search_block(turns: str, last: str, after: dict[str, int]) -> tuple[int, str, str]:
    """Iterative-deepening A* over some turns: cost with all that follows, edits, role reached.

    ``after`` has the cost of the turns behind the block by the role reached there. Each
    round searches depth first, trying edits in ASCII order, and gives up a path when its
    cost and the least cost to come exceed the bound; the next bound is the smallest sum that
    did. ``failed`` keeps what a state was found to need at least, so a state that failed is
    entered again only with a larger allowance. The first path that ends is the answer.
    """
    size = len(turns)
    to_come = [min(after.values())]
    for turn in reversed(turns):
        to_come.append(to_come[-1] + least_cost(turn))
    to_come.reverse()
    failed: dict[tuple[int, str], int] = {}
    bound = to_come[0]
    while True:
        # One entry for each state on the path: place, role, allowance, edits left to try, what a failed edit needed.
        path = [[0, last, bound, iter(moves(turns[0], last)), 1 << 60]]
        edits: list[str] = []
        while path:
            at, role, allowance, left, needed = path[-1]
            edit = next(left, None)
            if edit is None:
                failed[at, role] = needed
                path.pop()
                if path:
                    edits.pop()
                    path[-1][4] = min(path[-1][4], path[-1][2] - allowance + needed)
                else:
                    bound = needed
                continue
            initial, cost, used, reached = edit
            place = at + used
            need = after[reached] if place == size else failed.get((place, reached), to_come[place])
            if cost + need > allowance:
                path[-1][4] = min(needed, cost + need)
            elif place == size:
                return bound, "".join(edits) + initial, reached
            else:
                edits.append(initial)
                path.append([place, reached, allowance - cost, iter(moves(turns[place], reached)), 1 << 60])


def ending(last: str) -> tuple[int, str]:
    """Cost and edits after the last turn: whatever is missing is inserted."""
    edits = ""
    while last not in COMPLETE:
        last, edits = NEXT[last][-1], edits + "I"
    return INSERT * len(edits), edits


@lru_cache(maxsize=1 << 14)
def repair(turns: str) -> tuple[int, str]:
    """Least cost and first edits for a conversation given as one letter for each turn.

    A long conversation is searched in blocks from its end, so each search knows what
    everything behind its block costs and the work grows with the number of turns.
    """
    costs = {last: ending(last)[0] for last in NEXT}
    blocks = []
    for start in range((len(turns) - 1) // BLOCK * BLOCK, -1, -BLOCK) if turns else ():
        found = {last: search_block(turns[start:start + BLOCK], last, costs) for last in (NEXT if start else [""])}
        costs = {last: f[0] for last, f in found.items()}
        blocks.append(found)
    last, edits = "", []
    for found in reversed(blocks):
        _, part, last = found[last]
        edits.append(part)
    return costs[""], "".join(edits) + ending(last)[1]


class Conversation:
    """The turns of one conversation as they arrive in order.

    Only a letter and a digest of each turn stay in memory. Texts go to a buffer that
    moves to a scratch file of the task once it is large.
    """

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.letters: list[str] = []
        self.sizes: list[tuple[int, int]] = []
        self.seen: set[bytes] = set()
        self.texts = tempfile.SpooledTemporaryFile(max_size=SPOOL_BYTES)
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.turn = None
        self.initial: str | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.distinct = turn, self.distinct + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial
        role_bytes, text_bytes = role.encode(), text.encode()
        digest = hashlib.sha256(b"%d:" % len(role_bytes) + role_bytes + text_bytes).digest()
        letter = initial if initial and initial in "sua" else "x"
        end = text.rstrip(WHITE_SPACE)[-1:]
        if not end:
            self.blank, letter = self.blank + 1, MUST_GO
        elif digest in self.seen:
            self.duplicate, letter = self.duplicate + 1, MUST_GO
        elif end not in ".!?":
            self.truncated, letter = self.truncated + 1, letter.upper()
        self.seen.add(digest)
        self.letters.append(letter)
        self.sizes.append((len(role_bytes), len(text_bytes)))
        self.texts.write(role_bytes + text_bytes)

    def repaired(self, audit: str) -> Iterator[tuple[bytes, bytes]]:
        """Role and text of each turn after the edits."""
        self.texts.seek(0)
        sizes, last = iter(self.sizes), ""
        for edit in audit:
            role = text = b""
            if edit != "I":
                role, text = map(self.texts.read, next(sizes))
            if edit == "D":
                continue
            last = role[:1].decode() if edit == "K" else NEXT[last][-1]
            yield (role if edit == "K" else ROLES[last].encode()), text

    def result(self) -> tuple:
        cost, audit = repair("".join(self.letters))
        digest = hashlib.sha256()
        for number, (role, text) in enumerate(self.repaired(audit)):
            digest.update(b"\n" * (number > 0) + role + b":")
            digest.update(text)
        self.texts.close()
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest.hexdigest())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text) with its faults and its repair.

    Turns are taken by number, those without one first, and turns of the same number by
    role and text. ``gaps`` counts turn numbers that are missing between the first and the
    last, ``illegal`` neighbours that may not follow each other. A turn counts for its first
    fault only: blank, duplicate (role and text seen before in the conversation) or
    truncated (not ending in ``.``, ``!`` or ``?``). ``audit`` holds the initials of the
    edits and ``repaired_sha256`` a hash of the repaired ``role:text`` lines. A missing role
    or text is taken as one space; rows without a conv_id are one conversation. Other
    columns are ignored, and an empty table gives no rows.

    A conversation is read in order by one task, which keeps its texts out of memory.
    """
    ship_package(turns.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current: Conversation | None = None
        for batch in batches:
            for row in zip(*batch.columns):
                conv_id, turn, role, text = (value.as_py() for value in row)
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.result())
                    current = Conversation(conv_id)
                current.add(turn, role, text)
            yield as_batch(done)
            done = []
        if current:
            yield as_batch([current.result()])

    names = [field.split()[0] for field in RESULT.split(", ")]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string() if "string" in field else pa.int64() for field in RESULT.split(", ")]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    ordered = (turns.selectExpr("cast(conv_id AS long) AS conv_id", "cast(turn AS long) AS turn", "coalesce(role, ' ') AS role",
                                "coalesce(text, ' ') AS text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(read, RESULT)
