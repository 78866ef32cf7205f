import re
import random

import pytest

from tidewater.llm import conversations
from tidewater.llm.conversations import CUT_OFF, DUPLICATE, EMPTY, SOUND

SOUND_ROLES = re.compile(r"(s?(ua)+)?")


def slow_edits(codes, inserts):
    """Cheapest and then ASCII-least edits, by trying all with at most so many inserts."""
    found = []

    def go(at, letters, roles, cost):
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if at == len(codes):
            if SOUND_ROLES.fullmatch(roles):
                found.append((cost, letters))
        else:
            fault, role = divmod(codes[at], 4)
            go(at + 1, letters + "D", roles, cost + 4)
            if fault in (SOUND, CUT_OFF):
                extra = 3 * (fault == CUT_OFF)
                go(at + 1, letters + "K", roles + conversations.ROLES[role], cost + extra)
                for new in "ua":
                    go(at + 1, letters + "R", roles + new, cost + 3 + extra)
        if letters.count("I") < inserts:
            for new in "ua":
                go(at, letters + "I", roles + new, cost + 3)

    go(0, "", "", 0)
    return min(found)


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(400):
        codes = bytes(rng.randrange(4) + 4 * rng.choice([SOUND, SOUND, CUT_OFF, DUPLICATE, EMPTY])
                      for _ in range(rng.randint(0, 5)))
        assert conversations.cheapest_edits(codes) == slow_edits(codes, len(codes) + 1), codes


def test_long_conversations_are_edited_as_one():
    codes = bytes([1] + [2, 3] * 500 + [2] + [2, 3] * 700)  # an answer is missing after turn 1001
    assert conversations.cheapest_edits(codes) == (3, "K" * 1002 + "I" + "K" * 1400)


@pytest.fixture(scope="module")
def turns(spark):
    # made-up chats: sound, repeated, blank, cut off, wrongly attributed, without numbers, alone
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 4, "assistant", "And then"), (2, 5, "user", " \n"),
            (3, None, "user", "First."), (3, None, None, None), (3, 7, "user", "Then?"),
            (4, 1, "assistant", "Alone."), (None, 1, "user", "Nameless."), (None, 2, "assistant", "Yes.")]
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "conv_id long, turn long, role string, text string, edits string, copy int")


def test_faults_and_repaired_turns(spark, turns):
    audits = conversations.audit(turns).cache()
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 1, 11, "KDKD"), 3: (0, 1, 0, 0, 2, 7, "DKR"),
                     4: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = {}
    for r in sorted(conversations.repair(turns, audits).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {
        1: [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")],
        2: [("user", "Hi!"), ("assistant", "And then")], 3: [("user", "First."), ("assistant", "Then?")],
        4: [("user", ""), ("assistant", "Alone.")], None: [("user", "Nameless."), ("assistant", "Yes.")]}


def test_no_turns(spark, turns):
    audits = conversations.audit(turns.limit(0))
    assert audits.count() == conversations.repair(turns.limit(0), audits).count() == 0
