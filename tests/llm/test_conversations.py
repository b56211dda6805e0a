"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from ratingkit.llm import conversations

SPACE = " \t\n\x0b\f\r"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows, found):
    """Cost, letters and lines of the best edits, by searching all of them in order of cost, then letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, lines = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, letters, lines
        if (i, last) in done:
            continue
        done.add((i, last))
        following = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, letters + "I", i, following[0], (*lines, following + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, last, lines))
            if found[i] in (None, "truncated"):
                more = cost + 3 * (found[i] is not None)
                if role[:1] == following[0] or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (more, letters + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
                heapq.heappush(heap, (more + 3, letters + "R", i + 1, following[0], (*lines, f"{following}:{text}")))


@pytest.mark.parametrize("held", [1, 32 << 20])
def test_repairs_are_the_cheapest(spark, monkeypatch, held):
    monkeypatch.setattr(conversations, "HELD_CHARS", held)
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["La.", "Mi!", "sol", "Ré? \n", "", " \t", None, "la "]
    table = []
    for conv in [*range(300), None]:
        for turn in rng.sample([None, *range(12)], rng.randint(1, 9)):
            row = (conv, turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"La {rng.random()}.")
            table += [row] * rng.choice([1, 1, 1, 2])
    # One conversation that spans many batches.
    table += [(999, t, rng.choice(roles), f"La {t}.") for t in range(25_000)]
    turns = spark.createDataFrame([(*r, "x") for r in table], "conv_id long, turn long, role string, text string, edit string").repartition(7)
    steps = conversations.repair(turns)
    out = {r.conv_id: tuple(r)[1:] for r in conversations.summary(steps).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in table:
        by_conv[conv].append((turn, role or "", text or ""))
    assert out.keys() == by_conv.keys()
    for conv, rows in by_conv.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        found, known = faults(rows), {r[0] for r in rows if r[0] is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
        counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
        if conv == 999:
            assert out[conv][:5] == (gaps, *counts, illegal) and len(out[conv][6].replace("I", "")) == len(rows)
            continue
        cost, letters, lines = cheapest(rows, found)
        assert out[conv] == (gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    assert steps.filter("edit != 'D' and role is null or edit = 'D' and text is not null").count() == 0
    assert conversations.summary(conversations.repair(turns.limit(0))).count() == 0
