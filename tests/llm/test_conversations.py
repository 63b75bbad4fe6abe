"""Conversation repair against a search over all edits. The chat turns are made up for these tests."""

import heapq
import random

import pytest

from cohortkit.llm.conversations import Repair, repair, report

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Shortest path over (messages taken in, last role), ties by the letters of the edits."""
    heap, best = [(0, "", 0, "")], {}
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in best:
            continue
        best[i, last] = cost, edits
        written = [r for r in "ua" if r in NEXT[last]]
        for r in written:
            heapq.heappush(heap, (cost + 2, edits + "I", i, r))
        if i < len(rows):
            role, fault = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                left = cost + (fault == "truncated")
                if role and role in NEXT[last]:
                    heapq.heappush(heap, (left, edits + "K", i + 1, role))
                for r in written:
                    heapq.heappush(heap, (left + 2, edits + "R", i + 1, r))
    return min(best[len(rows), last] for last in ("", "a") if (len(rows), last) in best)


@pytest.mark.parametrize("roles", ["sua", "u", "ua", "uas", "x", "ux"])
def test_edits_are_the_cheapest(roles):
    pick = random.Random(roles)
    for k in range(600):
        rows = [(pick.choice(roles), pick.choice([None, None, "truncated", "blank", "duplicate"]) if k % 2 else None) for _ in range(pick.randint(0, 9))]
        work = Repair()
        edits = b"".join(work.add(*row) for row in rows) + work.end()
        assert (work.survivors[0][1], edits.decode()) == cheapest(rows)


def test_agreed_edits_leave_at_once():
    work, done = Repair(), b""
    for k in range(3000):
        done += work.add("ua"[k % 2], None)
        assert len(done) >= k - 3
    for _ in range(50_000):  # users only: two ways to pair them up stay open until the end
        done += work.add("u", None)
    assert len((done + work.end()).replace(b"I", b"")) == 53_000


def test_rows_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, None, None, None), (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "user", "breaks off"),
        (3, 0, "user", " \t"), (None, 5, "assistant", "No question."), (4, 1, "user", "x" * 200_000 + "!"),
    ]
    chats = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    repaired = repair(chats)
    found = {r.conv_id: r for r in report(repaired).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 3, 9, "DKDR"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 0, 0, 0, 0, 2, "KI")}
    second = [(r.role, r.text) for r in repaired.where("conv_id = 2").collect()]
    assert second == [(None, ""), ("user", "One."), (None, "One."), ("assistant", "breaks off")]
    assert report(repair(chats.limit(0))).collect() == []


def test_long_conversations_pass_in_many_batches(spark):
    rows = [(c, t, "ua"[t % 2] + "x", f"{t}.") for c in range(3) for t in range(900)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
        assert [(r.cost, r.audit) for r in report(repair(chats)).collect()] == [(0, "K" * 900)] * 3
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
