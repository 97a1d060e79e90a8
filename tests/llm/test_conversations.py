"""Conversation repair against all possible edits of short conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from tidewell.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SOUND = re.compile("(s?(ua)+)?")


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        written = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not written else "duplicate" if (role, text) in seen else
                      "truncated" if written[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Tries every edit of every row with every useful insertion between."""
    faults, added = faults_of(rows), ["", "u", "a", "ua", "au"]
    names, best = {"u": "user", "a": "assistant"}, None
    for ways in product("KUAD", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and w != "D" for f, w in zip(faults, ways)):
            continue
        for new in product(added, repeat=len(rows) + 1):
            cost, audit, out = 3 * len("".join(new)), "", []
            for k in range(len(rows) + 1):
                audit += "I" * len(new[k])
                out += [(names[r], "") for r in new[k]]
                if k < len(rows):
                    (_, role, text), way = rows[k], ways[k]
                    cost += {"K": 0, "D": 4}.get(way, 3) + 3 * (faults[k] == "truncated" and way != "D")
                    audit += way if way in "KD" else "R"
                    out += [] if way == "D" else [(role if way == "K" else names[way.lower()], text)]
            if (best is None or (cost, audit) < best[:2]) and SOUND.fullmatch("".join(r[:1] or "-" for r, _ in out)):
                best = cost, audit, out
    return best


def made_up_rows():
    """Made-up chat turns with every fault, out of order and with odd values."""
    r, rows = random.Random(4), []
    for conv in range(60):
        for turn in sorted(r.sample(range(9), r.randint(1, 3))):
            role = r.choice(["user", "assistant", "system", "user", "assistant", "tool", None])
            text = r.choice(["Yes.", "No!", "Well", "", " \n", "Why? ", None, f"Say {turn}.", "Also.é"])
            rows.append((conv, None if r.random() < 0.1 else turn, role, text, "x"))
            if r.random() < 0.15 and sum(x[0] == conv for x in rows) < 3:
                rows.append(rows[-1])
    counts = defaultdict(int)
    kept = []
    for row in rows:
        counts[row[0]] += 1
        kept += [row] if counts[row[0]] <= 3 else []
    return kept + [(None, 0, "user", "Hello.", None)]


def test_edits_are_the_cheapest(spark):
    rows, talks = made_up_rows(), defaultdict(list)
    for conv, turn, role, text, _ in rows:
        talks[conv].append((turn, role or "", text or ""))
    data = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in conversations.repair_report(data).collect()}
    turns = defaultdict(list)
    for r in conversations.repaired_turns(data).orderBy("position").collect():
        turns[r.conv_id].append((r.role, r.text))
    assert got.keys() == talks.keys()
    for conv, talk in talks.items():
        talk.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        cost, audit, out = cheapest(talk)
        r, faults, dated = got[conv], faults_of(talk), [t for t, _, _ in talk if t is not None]
        assert (r.cost, r.audit, turns[conv]) == (cost, audit, out), talk
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(dated) - min(dated) + 1 - len(set(dated)) if dated else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
    assert conversations.repair_report(data.where("false")).count() == 0


def test_long_conversations_cross_batches(spark):
    # Made-up chat turns: 30,000 in one conversation, one of them missing.
    talk = spark.range(30_000).where("id <> 17").selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    r = conversations.repair_report(talk).first()
    assert (r.gaps, r.illegal, r.cost, r.audit) == (1, 1, 3, "K" * 17 + "I" + "K" * 29_982)


def test_spilled_rows_read_the_same(monkeypatch):
    def repaired():
        told = conversations.Conversation("c")
        for turn in range(400, 0, -1):  # made-up chat turns
            told.add(turn, True, "user", f"É {turn}", "u", conversations.TRUNCATED if turn % 3 else conversations.SOUND)
        rolled = told.rows._rolled
        return rolled, list(told.repaired())

    whole = repaired()
    monkeypatch.setattr(conversations, "IN_MEMORY", 100)
    spilled = repaired()
    assert (whole[0], spilled[0]) == (False, True) and whole[1] == spilled[1]
