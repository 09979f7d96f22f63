"""Conversation repair against trying every repair. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from riskpanel.llm import dialogues

INSERTS = ["", "u", "a", "ua", "au"]


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def every_repair(turns):
    """(cost, audit, roles and texts) of the best repair among all, with up to two turns inserted in each place."""
    options = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        extra = 3 * (fault == "truncated")
        own = [(4, "D", "", None)]
        if fault in ("", "truncated"):
            own += [(extra, "K", role[:1] or "?", (role, text)), (3 + extra, "R", "u", ("user", text)), (3 + extra, "R", "a", ("assistant", text))]
        options.append(own)
    empty = {"u": ("user", ""), "a": ("assistant", "")}
    best = None
    for ins in itertools.product(INSERTS, repeat=len(turns) + 1):
        for edits in itertools.product(*options):
            roles = ins[0] + "".join(e[2] + i for e, i in zip(edits, ins[1:]))
            if not re.fullmatch("(s?(ua)+)?", roles):
                continue
            audit = "I" * len(ins[0]) + "".join(e[1] + "I" * len(i) for e, i in zip(edits, ins[1:]))
            cost = sum(e[0] for e in edits) + 3 * sum(map(len, ins))
            if best is None or (cost, audit) < best[:2]:
                kept = [empty[c] for c in ins[0]]
                for e, i in zip(edits, ins[1:]):
                    kept += [e[3]] * (e[1] != "D") + [empty[c] for c in i]
                best = cost, audit, kept
    return best


def by_whole_audits(turns):
    """(cost, audit) of the best repair, keeping the whole audit of the best way to each state."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def inserted(ways):
        ways = dict(ways)
        for _ in range(2):
            for state, (cost, audit) in list(ways.items()):
                for role in "ua":
                    to = after.get((state, role))
                    if to and (cost + 3, audit + "I") < ways.get(to, (1e9,)):
                        ways[to] = (cost + 3, audit + "I")
        return ways

    ways = inserted({"": (0, "")})
    for (_, role, _), fault in zip(turns, faults(turns)):
        new = {}
        extra = 3 * (fault == "truncated")
        for state, (cost, audit) in ways.items():
            moves = [(4, "D", state)]
            if fault in ("", "truncated"):
                moves += [(extra, "K", after.get((state, role[:1])))] + [(3 + extra, "R", after.get((state, r))) for r in "ua"]
            for price, edit, to in moves:
                if to is not None and (cost + price, audit + edit) < new.get(to, (1e9,)):
                    new[to] = (cost + price, audit + edit)
        ways = inserted(new)
    return min(ways[s] for s in ("", "a") if s in ways)


def made_up(n, seed):
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", ""]
    return [(i, rng.choices(roles, [5, 5, 2, 1, 1])[0], rng.choice(["One.", "Two!", "three", " \t", "", "Four? ", f"{i}."])) for i in range(n)]


def run(spark, talks):
    rows = [(name, turn, role, text, "x") for name, turns in talks.items() for turn, role, text in turns]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    edits = dialogues.repair_conversations(df.repartition(4))
    return edits, {r.conversation: r for r in dialogues.repair_summaries(edits).collect()}


def test_short_conversations_equal_every_repair(spark):
    talks = {i: made_up(1 + i % 3, i) for i in range(60)}
    _, got = run(spark, talks)
    for name, turns in talks.items():
        cost, audit, kept = every_repair(turns)
        text = "\n".join(f"{r}:{t}" for r, t in kept)
        assert (got[name].cost, got[name].audit, got[name].repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert (cost, audit) == by_whole_audits(turns)


def test_long_conversations(spark):
    talks = {i: made_up(20 * i, i) for i in range(1, 12)} | {50: [(i, "tool", f"{i}.") for i in range(3000)]}
    edits, got = run(spark, talks)
    for name, turns in talks.items():
        row, found = got[name], faults(turns)
        initials = [role[:1] for _, role, _ in turns]
        assert (row.cost, row.audit) == by_whole_audits(turns)
        assert [row.blank, row.duplicate, row.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    rows = edits.where("conversation = 5").orderBy("position").collect()
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in rows if r.edit != "D"))


def test_settled_edits_leave_at_once():
    repair = dialogues.Repair()
    waiting = 0
    for i in range(1000):
        given = list(repair.add((i, None, ("user", "assistant")[i % 2], "x."), "ua"[i % 2], False, False))
        waiting += 1 - len(given)
        assert waiting <= 10


def test_nulls_ties_and_gaps(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (1, 2, "user", "A."), (1, 2, "user", "A."), (1, 5, "assistant", "B."),
            (1, None, "system", "S.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conversation: r for r in dialogues.repair_summaries(dialogues.repair_conversations(df)).collect()}
    assert (got[1].audit, got[1].gaps, got[1].duplicate, got[1].illegal, got[1].cost) == ("KKDK", 2, 1, 1, 4)
    assert (got[None].audit, got[None].blank, got[None].cost, got[None].gaps) == ("DKI", 1, 7, 0)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_empty_table(spark, kind):
    df = spark.createDataFrame([], f"conv_id {kind}, turn long, role string, text string")
    assert dialogues.repair_summaries(dialogues.repair_conversations(df)).count() == 0
