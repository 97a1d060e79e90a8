"""Repair of conversations whose turns are missing, blank, repeated or cut off.

A sound conversation is an optional system turn, then user and assistant turns
in alternation. Its rows are sent to one place per conversation and sorted by
turn, so a task reads them as a stream. The cheapest edits are found on the way
from the last row to the first: for each role that may stand before a row, one
number says what the rest costs and one letter what to do first. The numbers
pass from batch to batch. The letters are one byte a row, kept with the row's
text in a buffer that spills to disk when a conversation is very long. They
are then followed from the first row on, which gives the repaired turns in
order without holding the conversation in memory.

Edits: ``K`` keeps a row (0), ``R`` gives it the role that fits (3), ``D``
deletes it (4), which blank and repeated rows need, ``I`` inserts an empty
turn (3). A row that was cut off costs 3 more if it stays. Of equally cheap
lists of edits the first in alphabetical order is taken.

Defined cases: null roles and texts count as empty; null turns come first and
are no gap; rows of equal turn are taken by role and text; rows without a
conversation id form one conversation; other roles must be changed or deleted;
an empty table has no conversations; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import struct
from collections.abc import Callable, Iterator
from itertools import islice
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import BLANKS

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
EDITS = "DIKR"
INSERT, RENAME, DELETE, CUT_OFF = 3, 3, 4, 3
#: States: the start, and after a system, a user or an assistant turn. What
#: each role leads to, where it may stand, and what an inserted turn leads to.
LEADS = {"s": 1, "u": 2, "a": 3}
ALLOWED = {"s": (0,), "u": (0, 1, 3), "a": (2,)}
FITTING = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
#: What it costs to end the conversation in each state.
ENDING = (0, 2 * INSERT, INSERT, 0)
IN_MEMORY = 8 << 20
RECORD = struct.Struct("<BBqq")


@functools.cache
def costs_before(later: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int, int]:
    """From the costs after a row to those before it, less their minimum; the
    minimum; and the first edit in each state, two bits each."""
    direct = []
    for state in range(4):
        ways = [(DELETE + later[state], "D")]
        if fault not in (BLANK, DUPLICATE):
            stays = CUT_OFF if fault == TRUNCATED else 0
            ways.append((stays + RENAME + later[FITTING[state]], "R"))
            if state in ALLOWED.get(initial, ()):
                ways.append((stays + later[LEADS[initial]], "K"))
        direct.append(min(ways))
    best = direct
    for _ in range(3):  # at most two turns are worth inserting in a row
        best = [min(way, (INSERT + best[FITTING[state]][0], "I")) for state, way in enumerate(direct)]
    least = min(best)[0]
    return tuple(cost - least for cost, _ in best), least, sum(EDITS.index(e) << 2 * q for q, (_, e) in enumerate(best))


class Conversation:
    """One conversation, told from its last row to its first."""

    def __init__(self, key: str):
        self.key, self.costs, self.base = key, ENDING, 0
        self.faults, self.illegal, self.turns = [0, 0, 0, 0], 0, 0
        self.first = self.last = self.next_initial = None
        self.rows = SpooledTemporaryFile(max_size=IN_MEMORY)

    def add(self, turn: int, dated: bool, role: str, text: str, initial: str, fault: int) -> None:
        if dated:
            self.turns += turn != self.first
            self.first, self.last = turn, turn if self.last is None else self.last
        if self.next_initial is not None:
            self.illegal += initial + self.next_initial not in ("su", "ua", "au")
        self.next_initial = initial
        self.faults[fault] += 1
        self.costs, least, edits = costs_before(self.costs, initial, fault)
        self.base += least
        held = (role.encode(), text.encode()) if fault in (SOUND, TRUNCATED) else (b"", b"")
        self.rows.write(b"".join((*held, RECORD.pack(edits, LEADS.get(initial, 0), *map(len, held)))))

    @property
    def cost(self) -> int:
        return self.base + self.costs[0]

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0

    def repaired(self) -> Iterator[tuple[str, str, bytes]]:
        """Each edit from the first row on, with the role and text it leaves."""
        at, state = self.rows.tell(), 0
        while at:
            self.rows.seek(at - RECORD.size)
            edits, kept, named, size = RECORD.unpack(self.rows.read(RECORD.size))
            at -= RECORD.size + named + size
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                state = FITTING[state]
                yield edit, ROLES[state], b""
            if edit == "D":
                yield edit, "", b""
                continue
            self.rows.seek(at)
            role, text = self.rows.read(named).decode(), self.rows.read(size)
            state = kept if edit == "K" else FITTING[state]
            yield edit, role if edit == "K" else ROLES[state], text
        while ENDING[state]:
            state = FITTING[state]
            yield "I", ROLES[state], b""
        self.rows.close()


def _told(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Conversations from sorted rows, wherever the batches are cut."""
    told = None
    for batch in batches:
        for key, *row in zip(*(batch[c].tolist() for c in ("_key", "_turn", "_dated", "_role", "_text", "_initial", "_fault"))):
            if told is None or key != told.key:
                if told:
                    yield told
                told = Conversation(key)
            told.add(*row)
    if told:
        yield told


def _stream(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows with their first fault, clustered by conversation, last turn first."""
    plain = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("_key"),
        F.coalesce(F.col(turn), F.lit(0)).cast("long").alias("_turn"), F.col(turn).isNotNull().alias("_dated"),
        F.coalesce(F.col(role), F.lit("")).alias("_role"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    written = F.btrim("_text", F.lit(BLANKS))
    # Both this window and the sort below find the rows of a conversation in
    # one partition already, and both can spill.
    same = Window.partitionBy("_key", "_role", "_text").orderBy("_dated", "_turn")
    found = plain.repartition("_key").withColumn("_copy", F.row_number().over(same))
    fault = (F.when(written == "", BLANK).when(F.col("_copy") > 1, DUPLICATE)
             .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return (found.withColumns({"_initial": F.left("_role", F.lit(1)), "_fault": fault})
            .sortWithinPartitions("_key", *(F.col(c).desc() for c in ("_dated", "_turn", "_role", "_text", "_copy"))).drop("_copy"))


def _per_conversation(rows: DataFrame, key: str, turn: str, role: str, text: str, columns: str,
                      made: Callable[[Conversation], Iterator[tuple]]) -> DataFrame:
    """The key and ``columns`` of the rows made of each conversation."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = ((told.key, *row) for told in _told(batches) for row in made(told))
        while block := list(islice(out, 2000)):
            yield pd.DataFrame(block, columns=["_key", *names])

    found = _stream(rows, key, turn, role, text).mapInPandas(run, f"_key string, {columns}")
    value = F.when(F.col("_key") != "", F.substring("_key", 2, 1 << 30)).cast(rows.schema[key].dataType)
    return found.select(value.alias(key), *names)


def repaired_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: ``position`` from 0, ``role``,
    ``text`` and the ``edit`` that left them."""
    def made(told: Conversation) -> Iterator[tuple]:
        stay = ((edit, name, said) for edit, name, said in told.repaired() if edit != "D")
        return ((i, name, said.decode(), edit) for i, (edit, name, said) in enumerate(stay))

    return _per_conversation(rows, key, turn, role, text, "position long, role string, text string, edit string", made)


def repair_report(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """For each conversation: missing turns, rows by their first fault, pairs
    of neighbours that break the alternation, the cost and letters of the
    cheapest edits, and the SHA-256 of the repaired ``role:text`` lines."""
    def made(told: Conversation) -> Iterator[tuple]:
        digest, audit, between = hashlib.sha256(), bytearray(), ""
        for edit, name, said in told.repaired():
            audit += edit.encode()
            if edit != "D":
                digest.update(f"{between}{name}:".encode() + said)
                between = "\n"
        yield told.gaps, *told.faults[BLANK:], told.illegal, told.cost, audit.decode(), digest.hexdigest()

    counts = "".join(f"{c} long, " for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _per_conversation(rows, key, turn, role, text, counts + "audit string, repaired_sha256 string", made)
