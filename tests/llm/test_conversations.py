"""Repair of conversations: against every possible repair of short ones, and odd rows.

All turns are made up for these tests.
"""

import hashlib
import itertools
import random
import re

from shoplake.llm.conversations import EditCosts, Repair, repair_conversations, summarize_repairs

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")
TURNS = "conv_id long, turn long, role string, text string, old_role string"


def cheapest(turns):
    """Cost, edits and roles of the best repair, by trying all with up to two insertions."""
    best = None
    for edits in itertools.product("KRD", repeat=len(turns)):
        if any(fault in ("blank", "duplicate") and edit != "D" for (_, fault), edit in zip(turns, edits)):
            continue
        cost = sum({"K": 0, "R": 1, "D": 2}[edit] + 5 * (fault == "truncated" and edit != "D")
                   for (_, fault), edit in zip(turns, edits))
        for inserted in range(3):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserted):
                audit, roles = "", []
                for at in range(len(turns) + 1):
                    new = [("I", "ua")] * places.count(at)
                    if at < len(turns):
                        new.append((edits[at], {"K": [turns[at][0]], "R": "ua", "D": [""]}[edits[at]]))
                    audit += "".join(edit for edit, _ in new)
                    roles += [choice for _, choice in new]
                if best is None or (cost + 5 * inserted, audit) < best[:2]:
                    fits = [r for r in map("".join, itertools.product(*roles)) if WELL_FORMED.match(r)]
                    if fits:
                        best = cost + 5 * inserted, audit, fits[0]
    return best


def search(turns, costs=EditCosts()):
    repair, edits = Repair(costs), []
    for at, (initial, fault) in enumerate(turns):
        edits += repair.add((at,), initial, fault)
    return "".join(edit for _, edit in [*edits, *repair.finish()])


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(5)
    for _ in range(300):
        turns = [(rng.choice("sua x"[:rng.choice([3, 5])]), rng.choice([None, None, None, "truncated", "blank"]))
                 for _ in range(rng.randrange(6))]
        assert search(turns) == cheapest(turns)[1], turns


def test_decided_turns_leave_memory():
    repair, waiting, most = Repair(EditCosts()), 0, 0
    rng = random.Random(6)
    for at in range(20_000):
        waiting += 1 - len(list(repair.add((at,), "ua"[at % 2] if rng.random() < 0.9 else "u", None)))
        most = max(most, waiting)
    assert most < 50
    # Users talking to themselves stay undecided to the end: it depends on their number.
    assert search([("u", None)] * 5_001) == "D" + "KR" * 2_500


def test_cheap_insertions_are_used():
    costs = EditCosts(rerole=3, delete=9, insert=1)
    assert search([("u", None)], costs) == "KI"
    assert search([("s", None)], costs) == "KII"
    assert search([("a", None)], costs) == "IK"


ROWS = [
    (1, 1, "user", "Hi.", "x"), (1, 2, "assistant", "Hello!", "x"), (1, 4, "user", "Hi.", "x"),
    (1, 5, "assistant", "What?", "x"),
    (2, None, "system", "Rules.", None), (2, 3, None, "Who?", None), (2, 7, "assistant", "Me. \n", None),
    (3, 1, "user", None, None), (3, 2, "assistant", " \t", None),
    (4, 1, "user", "Why?", None), (4, 1, "user", "Why?", None), (4, 2, "assistant", "It is", None),
    (None, None, None, None, None),
]


def test_odd_rows(spark):
    turns = spark.createDataFrame(ROWS, TURNS)
    repaired = repair_conversations(turns).collect()
    edits = {}
    for r in repaired:
        edits.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role, r.text, r.cost))
    assert edits == {
        1: [("K", None, "user", "Hi.", 0), ("D", None, None, None, 2), ("D", "duplicate", None, None, 2),
            ("K", None, "assistant", "What?", 0)],
        2: [("K", None, "system", "Rules.", 0), ("R", None, "user", "Who?", 1), ("K", None, "assistant", "Me. \n", 0)],
        3: [("D", "blank", None, None, 2), ("D", "blank", None, None, 2)],
        4: [("D", None, None, None, 2), ("D", "duplicate", None, None, 2), ("D", "truncated", None, None, 2)],
        None: [("D", "blank", None, None, 2)],
    }


def test_summaries(spark):
    turns = spark.createDataFrame(ROWS, TURNS)
    known = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (5,), (None,)], "conv_id long")
    rows = {r.conv_id: tuple(r)[1:] for r in summarize_repairs(turns, known).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows == {
        1: (1, 0, 1, 0, 0, 4, "KDDK", sha("user:Hi.\nassistant:What?")),
        2: (3, 0, 0, 0, 2, 1, "KRK", sha("system:Rules.\nuser:Who?\nassistant:Me. \n")),
        3: (0, 2, 0, 0, 0, 4, "DD", sha("")),
        4: (0, 0, 1, 1, 1, 6, "DDD", sha("")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 1, 0, 0, 0, 2, "D", sha("")),
    }
    assert summarize_repairs(turns.limit(0)).count() == 0
