"""Repairing conversations so that user and assistant take turns.

A repaired conversation is empty, or it has a system message at most and then pairs
of a user's and an assistant's message. Blank and repeated messages are deleted; for
the rest the cheapest edits are chosen by the Viterbi algorithm, one survivor for each
role that can come last. Survivors share their past in a tree with reference counts:
what all of them agree on is final and leaves at once, so a task keeps only the
messages that are still open, however long the conversation.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.support import with_workers

KEEP, REROLE, DELETE, INSERT = b"K", b"R", b"D", b"I"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1  # cost of leaving a message that breaks off
_NEXT = {"": "us", "s": "u", "u": "a", "a": "u"}  # initials that may follow; edits write the first of them
_LAST = ("", "a")  # what a repaired conversation may end with
# what it costs at most to go on from one last role as one could from another: by insertions, or by deleting a system message
_DETOUR = {"u": {"": 2, "s": 2, "a": 2}, "a": {"": 4, "s": 4, "u": 2}, "s": {"": 0, "u": 2, "a": 0}, "": {"s": 4, "u": 5, "a": 3}}
_NAMES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\f\r"


def _moves(last: str, initial: str, fault: str | None) -> list[tuple[str, int, bytes]]:
    """The cheapest edits that take in one message and end with each possible role: ``(role, cost, edits)``."""
    best: dict[str, tuple[int, bytes]] = {}
    for inserted in range(3):
        left = TRUNCATED if fault == "truncated" else 0
        found = [(last, COST["D"], DELETE)]
        if fault not in ("blank", "duplicate"):
            found.append((_NEXT[last][0], COST["R"] + left, REROLE))
            if initial and initial in _NEXT[last]:
                found.append((initial, left, KEEP))
        for role, cost, edit in found:
            option = (cost + inserted * COST["I"], INSERT * inserted + edit)
            best[role] = min(best.get(role, option), option)
        last = _NEXT[last][0]
    return [(role, *option) for role, option in best.items()]


class _Past:
    """Edits that a survivor has and, before them, those it shares with others."""

    __slots__ = ("before", "edits", "refs")

    def __init__(self, before: _Past | None, edits: bytes):
        self.before, self.edits, self.refs = before, bytearray(edits), 1
        if before:
            before.refs += 1

    def release(self) -> None:
        past: _Past | None = self
        while past:
            past.refs -= 1
            past = past.before if not past.refs else None


class Repair:
    """The edits of one conversation, given out as soon as they are certain.

    Among the cheapest edits those that sort first are chosen. No survivor's edits
    begin another's, because all end with the same message; so one rank for each
    settles every tie over their whole open past.
    """

    _moves: dict[tuple[str, str, str | None], list] = {}

    def __init__(self):
        self.survivors = [("", 0, _Past(None, b""))]  # last role, cost, edits; by rank

    def _step(self, options: dict[str, tuple[int, int, bytes]]) -> bytes:
        chosen = sorted((rank, edits, role, cost) for role, (cost, rank, edits) in options.items())
        old = [past for _, _, past in self.survivors]
        self.survivors = [(role, cost, _Past(old[rank], edits)) for rank, edits, role, cost in chosen]
        for past in old:
            past.release()
        for _, _, past in self.survivors:
            while past.before:
                before = past.before
                if before.refs > 1:
                    past = before
                else:  # nobody else has this past
                    before.edits += past.edits
                    past.edits, past.before = before.edits, before.before
        done = bytes(past.edits)  # of the root, which all share
        past.edits = bytearray()
        return done

    def add(self, initial: str, fault: str | None) -> bytes:
        """Takes in the next message; returns the edits that have become certain."""
        options: dict[str, tuple[int, int, bytes]] = {}
        for rank, (last, so_far, _) in enumerate(self.survivors):
            key = (last, initial, fault)
            moves = self._moves.get(key) or self._moves.setdefault(key, _moves(*key))
            for role, cost, edits in moves:
                option = (so_far + cost, rank, edits)
                options[role] = min(options.get(role, option), option)
        # a survivor that costs more than a detour from another can never win
        return self._step({role: option for role, option in options.items()
                           if all(option[0] <= options[r][0] + cost for r, cost in _DETOUR[role].items() if r in options)})

    def end(self) -> bytes:
        """The edits that were still open."""
        ends = []
        for rank, (last, cost, _) in enumerate(self.survivors):
            edits = b""
            while last not in _LAST:
                last, cost, edits = _NEXT[last][0], cost + COST["I"], edits + INSERT
            ends.append((cost, rank, edits))
        return self._step({"": min(ends)})


class _Waiting:
    """Messages whose edits are open, first in first out; many or long ones wait on disk."""

    def __init__(self):
        self.file, self.first, self.end = SpooledTemporaryFile(max_size=1 << 24), 0, 0

    def put(self, message: tuple) -> None:
        self.file.seek(self.end)
        pickle.dump(message, self.file)
        self.end = self.file.tell()

    def take(self) -> tuple:
        self.file.seek(self.first)
        message = pickle.load(self.file)
        self.first = self.file.tell()
        if self.first == self.end:
            self.first = self.end = 0
        return message


def faults(messages: DataFrame) -> DataFrame:
    """Adds ``fault`` to rows ``conv_id, turn, role, text``: the first that applies of blank, duplicate, truncated."""
    end = F.rtrim("text", F.lit(_BLANKS))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return messages.withColumn("fault", F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                               .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Edits every conversation at the least cost; among equally cheap edits those whose letters sort first.

    Messages are taken by turn, nulls first, then role, then text. Returns a row
    per edit: ``conv_id, edit, turn, old_role, role, text, fault``. ``edit`` is K
    (kept), R (other role), D (deleted: ``role`` is null) or I (an empty message
    inserted: ``turn`` and ``old_role`` are null). A conversation's rows follow one
    another within one partition, which :func:`report` relies on.

    A message is at fault if it is blank, has the role and text of an earlier one,
    or doesn't end with a full stop, exclamation or question mark. Null roles and
    texts count as empty; a null identifier is a conversation like any other. Other
    columns are left out, and an empty table gives no rows.
    """
    with_workers(conversations.sparkSession)
    rows = faults(conversations.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    # identifiers and turns pass through Python as text, which keeps nulls and every digit
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault")
    columns = ["conv_id", "edit", "turn", "old_role", "role", "text", "fault"]

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, waiting, work, last, out = None, _Waiting(), None, "", []

        def apply(edits: bytes) -> None:
            nonlocal last
            for edit in edits.decode():
                turn, old, text, fault = (None, None, "", None) if edit == "I" else waiting.take()
                role = old if edit == "K" else None if edit == "D" else _NAMES[_NEXT[last][0]]
                last = role[0] if role else last
                out.append((conv, edit, turn, old, role, text, fault))

        for batch in batches:
            for c, turn, role, text, fault in batch.itertuples(index=False, name=None):
                if work is None or c != conv:
                    if work:
                        apply(work.end())
                    conv, work, last = c, Repair(), ""
                waiting.put((turn, role, text, fault))
                apply(work.add(role[:1], fault))
            yield pd.DataFrame(out, columns=columns)
            out.clear()
        if work:
            apply(work.end())
            yield pd.DataFrame(out, columns=columns)

    found = rows.mapInPandas(edited, ", ".join(f"{c} string" for c in columns))
    return found.withColumns({"conv_id": F.col("conv_id").cast(conversations.schema[conv_col].dataType), "turn": F.col("turn").cast("long")})


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation that :func:`repair` returns, from its rows in their order.

    ``gaps`` (turns missing between the first and the last), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` messages, ``illegal`` (neighbours
    before the repair whose roles may not follow each other), ``cost``, ``audit``
    (all edits' letters) and ``repaired_sha256``, the hash of ``role:text`` lines.
    """
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, seen = None, None

        def row() -> tuple:
            first, last, distinct = seen["turns"]
            gaps = last - first + 1 - distinct if distinct else 0
            return (conv, gaps, seen["blank"], seen["duplicate"], seen["truncated"], seen["illegal"], seen["cost"],
                    seen["audit"].decode(), seen["hash"].hexdigest())

        for batch in batches:
            out = []
            for c, edit, turn, old, role, text, fault in batch.itertuples(index=False, name=None):
                if seen is None or c != conv:
                    if seen:
                        out.append(row())
                    conv = c
                    seen = {"turns": (0, 0, 0), "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                            "audit": bytearray(), "hash": hashlib.sha256(), "before": None, "lines": 0}
                if edit != "I":
                    if fault:
                        seen[fault] += 1
                    seen["illegal"] += seen["before"] is not None and seen["before"] + old[:1] not in ("su", "ua", "au")
                    seen["before"] = old[:1]
                    if turn is not None:
                        turn, (first, last, distinct) = int(turn), seen["turns"]
                        seen["turns"] = (first if distinct else turn, turn, distinct + (not distinct or turn != last))
                seen["cost"] += COST[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                seen["audit"] += edit.encode()
                if role is not None:
                    seen["hash"].update(("\n" * (seen["lines"] > 0) + f"{role}:{text}").encode())
                    seen["lines"] += 1
            yield pd.DataFrame(out, columns=columns)
        if seen:
            yield pd.DataFrame([row()], columns=columns)

    texts = repaired.select(F.col("conv_id").cast("string"), "edit", F.col("turn").cast("string"), "old_role", "role", "text", "fault")
    found = texts.mapInPandas(summed, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                        "cost long, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(repaired.schema["conv_id"].dataType))
