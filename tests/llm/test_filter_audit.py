"""The audit of filters against a simulation of every order, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from canopy.llm import filter_audit

WORDS = [f"word{k}" for k in range(400)]


def _texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " \n", "é 漢字 \x00 😀", "A|B", "\x0b".join(WORDS), "ÀÉ " * 60]
    for _ in range(150):
        words = rng.choices(WORDS[: rng.choice([20, 400])], k=rng.choice([10, 49, 50, 51, 90]))
        words[0] += rng.choice(["", "", "$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
        texts.append(" ".join(words))
    return texts + texts[:40] + [texts[9]] * 30


def _simulated(rows: list[tuple], good: set[int], toxic: set[int]) -> dict[tuple, list[int]]:
    first, failing = {}, {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        capitals = len(re.findall("[A-Z]", text or ""))
        tests = [
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * capitals > 5 * len(text or ""),
            bool(re.search(r"[#$%&*|]", text or "")),
            first.setdefault(text or "", doc_id) < doc_id,
        ]
        failing[doc_id] = {f for f, fails in zip("ABCDE", tests) if fails}
    found: dict[tuple, list[int]] = {}
    removed: Counter = Counter()
    for order in permutations("ABCDE"):
        for part in {p or "" for *_, p in rows}:
            left = [d for d, _, p in rows if (p or "") == part]
            every = left
            for step, f in enumerate(order, 1):
                here = [d for d in left if f in failing[d]]
                redundant = sum(f in failing[d] for d in every) - len(here)
                unique = sum(failing[d] == {f} for d in every)
                left = [d for d in left if f not in failing[d]]
                lost = [len(good & set(here)), len(toxic & set(here))]
                found[part, "".join(order), step] = [len(left), len(here), redundant, unique, *lost]
                removed[part, f] += len(here)
    return {(p, o, s): [*v, removed[p, o[s - 1]]] for (p, o, s), v in found.items()}


def test_every_order_matches_a_simulation(spark):
    rows = [(k, t, [None, "web", "news", "web"][k % 4]) for k, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    marks = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 200, 3)] + [(1, None, None), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failures(filter_audit.judge(docs), labels)).collect()
    good, toxic = {k for k, q, _ in marks if q == 1}, {k for k, _, t in marks if t == 1}
    assert {tuple(r[:3]): list(r[3:]) for r in found} == _simulated(rows, good, toxic)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failures(filter_audit.judge(docs), labels)).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(None, "x", "web"), (None, "x", "web"), (3, "x", "web"), (3, "x", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.failures(filter_audit.judge(docs), labels).collect()
    # the one text that counts as the first belongs to the row with the smallest id
    assert {r["failed"]: (r["n"], r["good"], r["toxic"]) for r in found} == {1: (1, 1, 1), 17: (3, 1, 1)}
