"""Repairs against a search through all edit sequences. All chat turns here are made up for the test."""

import hashlib
import itertools
import random

from accesslens.llm.conversation_repair import BLOCK, cheapest_repair, repaired_roles
from accesslens.llm.queries import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, mark long, row int"
SOUND, CUT, GONE = "suao", "SUAO", "01234567"


def least_cost(marks):
    """Turn by turn: the cheapest edits, first by ASCII, that lead to each text of role initials seen so far."""
    step = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insertions(ways):
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                for role in step[state]:
                    if role != "s":
                        ways[role] = min(ways.get(role, (1e9, "")), (cost + 5, edits + "I"))
        return ways

    ways = insertions({"": (0, "")})
    for mark in marks:
        found = {}
        for state, (cost, edits) in ways.items():
            options = [(state, 2, "D")]
            if mark not in GONE:
                extra = 5 * (mark in CUT)
                options += [(role, extra, "K") for role in step[state] if role == mark.lower()]
                options += [(role, extra + 1, "R") for role in step[state] if role != "s"]
            for after, more, letter in options:
                found[after] = min(found.get(after, (1e9, "")), (cost + more, edits + letter))
        ways = insertions(found)
    return min(ways[state] for state in ("", "a") if state in ways)


def test_cheapest_repair_equals_a_search_from_left_to_right():
    draw = random.Random(5)
    short = ("".join(m) for n in range(4) for m in itertools.product("suaoUA04", repeat=n))
    long = ("".join(draw.choices("suuuaaaoSUA05", k=draw.randint(4, 150))) for _ in range(300))
    for marks in itertools.chain(short, long):
        assert cheapest_repair(marks) == least_cost(marks), marks


def test_repaired_roles_follow_the_edits():
    assert repaired_roles("suaa", "KKKD") == ["S", "U", "A", ""]
    assert repaired_roles("aau", "IKIKD") == ["uA", "uA", ""]
    assert repaired_roles("ou", "RDI") == ["U", "a"]


def lines(found):
    return {r.conv_id: r for r in found.collect()}


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because.")]
    rows += [(2, 5, "assistant", "Yes!  "), (2, 9, "assistant", "No.")]
    # A turn without a number comes first; then white space, no text, a cut-off text, copies and no role.
    rows += [(3, None, "user", "Hello."), (3, 1, "assistant", " \t\n"), (3, 2, "user", None), (3, 3, "assistant", "It is")]
    rows += [(3, 4, "user", "Hello.")] * 2 + [(3, 7, None, "Hi.")]
    rows += [(4, None, None, None), (None, 1, "user", "Of no conversation.")]
    rows = [(*r, "x", 7, 1) for r in rows]
    found = lines(repaired_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert set(found) == {1, 2, 3, 4}
    values = {k: tuple(r)[1:-1] for k, r in found.items()}
    assert values[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert values[2] == (3, 0, 0, 0, 1, 1, "RK")
    assert values[3] == (2, 2, 2, 1, 2, 11, "KDDDDDR")
    assert values[4] == (0, 1, 0, 0, 0, 2, "D")
    assert found[1].repaired_sha256 == digest("system:Be brief.", "user:Why?", "assistant:Because.")
    assert found[2].repaired_sha256 == digest("user:Yes!  ", "assistant:No.")
    assert found[3].repaired_sha256 == digest("user:Hello.", "assistant:Hi.")
    assert found[4].repaired_sha256 == digest()


def test_a_long_conversation_is_repaired_over_its_blocks(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3 * BLOCK) if i != BLOCK + 1]
    found = lines(repaired_conversations(spark.createDataFrame([(*r, "x", 7, 1) for r in rows], SCHEMA)))[1]
    assert (found.gaps, found.illegal, found.cost, found.audit.count("D")) == (1, 1, 2, 1)
    # The first of equally cheap repairs deletes the user turn before the gap.
    kept = [f"{role}:{text}" for _, i, role, text in rows if i != found.audit.index("D")]
    assert found.repaired_sha256 == digest(*kept)


def test_no_turns_give_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
