"""Repairs equal a search through all edits; the turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from wordspace.llm.conversation_repair import COST, Repair, Turn, _faulty, repair_conversations, summarize_repairs


def cheapest(rows):
    """(cost, edits, repaired lines) by trying all edits, with up to two inserted turns at a place."""
    best = None
    places = product(("", "I", "II"), repeat=len(rows) + 1)
    for inserted in places:
        for edits in product("KRD", repeat=len(rows)):
            cost, order, lines = 0, "", []
            for insert, edit, row in zip(inserted, [*edits, ""], [*rows, None], strict=True):
                for _ in insert:
                    cost, order = cost + 5, order + ("a" if order.endswith("u") else "u")
                    lines.append(("user" if order[-1] == "u" else "assistant") + ":")
                if row is None or edit == "D":
                    cost += 2 * (edit == "D")
                    continue
                if row.fault in ("blank", "duplicate"):
                    break
                wanted = "assistant" if order.endswith("u") else "user"
                role = row.role if edit == "K" else wanted
                cost += COST[edit] + 5 * (row.fault == "truncated")
                order += role[:1] or "?"
                lines.append(f"{role}:{row.text}")
            else:
                turns = order.removeprefix("s")
                if turns == "ua" * (len(turns) // 2) and (turns or not order):
                    audit = "".join(i + e for i, e in zip(inserted, [*edits, ""], strict=True))
                    best = min(best or (cost, audit, lines), (cost, audit, lines))
    return best


def test_equals_all_edits():
    made = random.Random(3)
    for _ in range(120):
        rows, seen = [], set()
        for n in range(made.randint(0, 4)):
            role, text = made.choice(["system", "user", "assistant", "user", "assistant", " "]), made.choice(["a.", "b!", "c", "  "])
            rows.append(Turn(n, role, text, _faulty(text, (role, text) in seen)))
            seen.add((role, text))
        repair, audit = Repair(), []
        for row in rows:
            audit += [edit for edit, _ in repair.take(row)]
        spent = min(c + 5 * (s == "u") for s, (c, _, _) in repair.survivors.items() if s != "s")
        audit += [edit for edit, _ in repair.end()]
        assert (spent, "".join(audit)) == cheapest(rows)[:2], rows


def test_edits_leave_early():
    """A long conversation holds only a few nodes at any time."""
    repair, left = Repair(), 0
    for n in range(5000):
        text = "cut off" if n % 7 == 0 else "whole."
        left += sum(1 for _ in repair.take(Turn(n, ("user", "assistant")[n % 2] if n % 11 else "system", f"{n} {text}", _faulty(text, False))))
        assert n - left < 60


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_tables(table):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "No"), (2, None, None, None),
            (2, 3, "user", "a" * 300_000 + "."), (None, 1, "assistant", "x."), (None, 1, "assistant", "x."), (3, 5, "system", "Be brief."), (3, 6, "user", "Go!"), (3, 7, "assistant", "Gone.")]
    turns = table([(*r, "z") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    found = {r.conv_id: tuple(r)[1:] for r in summarize_repairs(repair_conversations(turns)).collect()}
    assert found[1] == (2, 0, 1, 1, 1, 4, "KKDD", digest("user:Hi.", "assistant:Yes?"))
    assert found[2] == (0, 1, 0, 0, 1, 4, "DD", digest(""))
    assert found[None] == (0, 0, 1, 0, 1, 4, "DD", digest(""))
    assert found[3] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Go!", "assistant:Gone."))
    assert summarize_repairs(repair_conversations(turns.limit(0))).count() == 0
    kept = repair_conversations(turns).where("conv_id = 3").orderBy("at").collect()
    assert [(r.edit, r.new_role, r.new_text) for r in kept] == [("K", r[2], r[3]) for r in rows[-3:]]
