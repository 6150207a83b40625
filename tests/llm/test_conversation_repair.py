import hashlib
import itertools
import random

import pytest

from claimspark.llm import conversation_repair
from claimspark.llm.conversation_repair import repair_report, repaired_turns

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def well_formed(initials: str) -> bool:
    pairs = initials[1:] if initials[:1] == "s" else initials
    return not initials or (len(pairs) > 0 and pairs == "ua" * (len(pairs) // 2))


def faults(turns):
    seen = set()
    for role, text in turns:
        end = text.rstrip(SPACE)
        yield "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))


def brute_force(turns):
    """The least ``(cost, letters, repaired turns)`` over all edits with up to two insertions in each gap."""
    options = []
    for (role, text), fault in zip(turns, faults(turns), strict=True):
        own = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            own += [(extra, "K", [(role, text)])] + [(1 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(own)
    gap = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    choices = [gap, *itertools.chain.from_iterable((own, gap) for own in options)]
    best = None
    for path in itertools.product(*choices):
        rows = [row for step in path for row in step[2]]
        if well_formed("".join(role[:1] or "?" for role, _ in rows)):
            found = (sum(step[0] for step in path), "".join(step[1] for step in path), rows)
            best = found if best is None or found[:2] < best[:2] else best
    return best


def test_cheapest_edits_equal_those_of_brute_force(spark):
    rng = random.Random(5)
    # Turns made up for the test.
    texts = ["Yes.", "No", "Why?", " \n", "Fine! ", "Go."]
    made = {n: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(n % 4)] for n in range(1, 80)}
    rows = [(conv, i, *turn) for conv, turns in made.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    reports = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(reports) == {conv for conv, turns in made.items() if turns}
    for conv, report in reports.items():
        cost, letters, repaired = brute_force(made[conv])
        assert (report.cost, report.audit) == (cost, letters), made[conv]
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        named = list(faults(made[conv]))
        assert [report.blank, report.duplicate, report.truncated] == [named.count(f) for f in ("blank", "duplicate", "truncated")]
        roles = "".join(role[0] for role, _ in made[conv])
        assert report.illegal == sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))


def reference_path(turns):
    """Cheapest cost and letters with whole strings kept per state; usable for longer conversations."""
    best = {conversation_repair.EMPTY: (0, "")}
    for (role, _), fault in zip(turns, faults(turns), strict=True):
        kind = "blank" if fault == "duplicate" else fault
        paths = [
            (after, (cost + spent, letters + more))
            for state, (cost, letters) in best.items()
            for after, spent, more, _ in conversation_repair.STEPS[state, role[0] if role[0] in "sua" else "?", kind]
        ]
        best = {after: min(p for a, p in paths if a == after) for after, _ in paths}
    return min((cost + spent, letters + "I" * len(added)) for s, (cost, letters) in best.items() for spent, added in conversation_repair.ENDS[s])


@pytest.mark.parametrize("held", [0, 1 << 20])
def test_long_conversations(spark, monkeypatch, held):
    """Paths that stay open to the end, one that closes at once, and turns that wait on disk."""
    made = {
        1: [("user", f"Line {i}.") for i in range(6001)],
        2: [(("user", "assistant")[i % 2], f"Line {i}.") for i in range(6000)],
        3: [("system", f"Line {i // 2}.") for i in range(3000)],
        4: [(random.Random(i).choice(["user", "assistant", "tool"]), f"Line {i}" + "." * (i % 7 > 0)) for i in range(5000)],
    }
    for conv, turns in made.items():
        monkeypatch.setattr(conversation_repair, "HELD_CHARS", held)
        rows = [(conv, i, role, text, fault) for i, ((role, text), fault) in enumerate(zip(turns, faults(turns), strict=True))]
        edits = list(conversation_repair._edits(iter(rows)))
        assert (sum(e[-1] for e in edits), "".join(e[4] for e in edits)) == reference_path(turns)
        assert [e[1] for e in edits if e[4] != "I"] == list(range(len(turns)))
        assert well_formed("".join(e[5][0] for e in edits if e[5] is not None))


def test_paths_close_early_in_ordinary_conversations():
    paths = conversation_repair.Survivors()
    for i in range(10_000):
        paths.add("ua"[i % 2], "")
        list(paths.decided())
        assert len(paths.in_use) - paths.first < 4


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "First."), (1, 5, None, "Last."), (1, 5, None, "Last."), (2, 1, "user", None), (None, 3, "user", "Hello."),
        (None, 9, "assistant", "Bye."), (3, 2, "user", "Same."), (3, 2, "assistant", "Same."),
    ]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA + ", edit string, cost int")
    reports = {r.conv_id: r for r in repair_report(turns).collect()}
    assert (reports[1].audit, reports[1].gaps, reports[1].duplicate) == ("KRD", 0, 1)
    assert (reports[2].audit, reports[2].blank) == ("D", 1)
    assert (reports[None].audit, reports[None].gaps) == ("KK", 5)
    assert (reports[3].audit, reports[3].cost) == ("RR", 2)  # by role: the assistant's turn comes first
    assert repaired_turns(turns).filter("conv_id = 1 and edit = 'R'").first().role == "assistant"
    assert repair_report(turns.filter("false")).count() == 0
