"""Conversation repair against a search of all edits, on short made-up chats."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from ordersight.llm import conversation_repair as R

SOUND = re.compile("(s?(ua)+)?")


def search(rows):
    """Least (cost, initials, lines) of all ways to repair rows of (role, text, fault), tried one by one."""
    best = None
    ways = [(0, "", ())]
    inserts = [(2, "I", ("user:",)), (2, "I", ("assistant:",))]
    gaps = [(0, "", ())] + inserts + [(a[0] + b[0], "II", a[2] + b[2]) for a in inserts for b in inserts]
    for row in [*rows, None]:
        ways = [tuple(x + y for x, y in zip(w, g)) for w in ways for g in gaps]
        if row is not None:
            role, text, fault = row
            own = [(3, "D", ())]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                own += [(extra, "K", (f"{role}:{text}",))] + [(2 + extra, "R", (f"{r}:{text}",)) for r in ("user", "assistant")]
            ways = [tuple(x + y for x, y in zip(w, o)) for w in ways for o in own]
        # Of ways that leave the same roles, only the least can win.
        least = {}
        for w in ways:
            roles = "".join(line[0] for line in w[2])
            if SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or roles == "s":
                state = roles[-1:]
                least[state] = min(least.get(state, w), w)
        ways = list(least.values())
    best = min(w for w in ways if SOUND.fullmatch("".join(line[0] for line in w[2])))
    return best


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        bare = text.rstrip(" \t\n\r\x0b\x0c")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_cheapest_edits_of_all_short_conversations():
    codes = [f"{4 * role + fault:x}" for role in range(4) for fault in (0, 1, 3)]
    names = ["system", "user", "assistant", "tool"]
    chats = ["".join(c) for n in range(4) for c in itertools.product(codes, repeat=n)]
    for chat, (cost, audit, _) in zip(chats, R.cheapest_edits(chats), strict=True):
        rows = [(names[int(c, 16) // 4], "x", R.FAULTS[int(c, 16) % 4]) for c in chat]
        assert (cost, audit) == search(rows)[:2], chat


def test_reports_match_the_search(spark):
    draw = random.Random(5)
    texts = ["Yes.", "No", " \n", "", "Why?", "Because. ", "ça va"]
    chats = {c: [(draw.choice(["user", "assistant", "system", "tool"]), draw.choice(texts)) for _ in range(draw.randrange(1, 9))]
             for c in range(60)}
    # One chat is longer than a block of turns, and one begins far below zero.
    chats[100] = [("user" if i % 2 == 0 else "assistant", f"Line {i}." if i % 7 else "") for i in range(2500)]
    rows = [(c, i * 3 - (5000 if c == 7 else 0), role, text, "extra") for c, chat in chats.items() for i, (role, text) in enumerate(chat)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string")
    found = {r["conv_id"]: r for r in R.repair_report(frame).collect()}
    assert found.keys() == chats.keys()
    for c, chat in chats.items():
        marked, roles = faults(chat), "".join(role[0] for role, _ in chat)
        cost, audit, lines = search(marked)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit)
        assert found[c]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert found[c]["gaps"] == 2 * (len(chat) - 1)
        assert found[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        for fault in ("blank", "duplicate", "truncated"):
            assert found[c][fault] == sum(m[2] == fault for m in marked)


def test_nulls_repeats_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert R.repair_report(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, "user", "Hi."), (None, 1, "assistant", "Hello."), (None, 1, "assistant", "Hello."), (1, 0, None, None)]
    found = {r["conv_id"]: r for r in R.repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert (found[None]["audit"], found[None]["duplicate"], found[None]["gaps"]) == ("KKD", 1, 0)
    assert found[None]["repaired_sha256"] == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert (found[1]["audit"], found[1]["blank"], found[1]["repaired_sha256"]) == ("D", 1, hashlib.sha256(b"").hexdigest())
