"""Periodic runs against a plain search that tries every period."""

import random

import pytest

from accountlens.llm.periodic import periodic_runs


def plain_runs(w: list[str], min_length: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(w) // 2 + 1):
        k = 0
        while k + q < len(w):
            start = k
            while k + q < len(w) and w[k] == w[k + q]:
                k += 1
            if k > start and k + q - start >= max(min_length, 2 * q):
                found.setdefault((start, k + q - start), q)
            k += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def without_repetitions(w: list[str], runs) -> str:
    gone = {k for start, n, q in runs for k in range(start + q, start + n)}
    return " ".join(x for k, x in enumerate(w) if k not in gone)


def invented(pick: random.Random) -> str:
    """Random words with repeated stretches, some of them damaged."""
    words = [pick.choice("abcdefgh"[:pick.choice((1, 2, 3, 8))]) for _ in range(pick.randint(0, 80))]
    for _ in range(pick.randint(0, 4) if words else 0):
        at = pick.randrange(len(words))
        words[at:at] = words[at:at + pick.randint(1, 12)] * pick.randint(1, 6)
        if pick.random() < 0.3:
            words[pick.randrange(len(words))] = "x"
    return pick.choice(("", " ")) + pick.choice((" ", "\n", " \t")).join(words)


def fibonacci(n: int) -> str:
    """A text with as many different runs as there can be."""
    a, b = ["a"], ["a", "b"]
    for _ in range(n):
        a, b = b, b + a
    return " ".join(b)


@pytest.mark.parametrize("min_length", [1, 4, 12])
def test_runs_equal_a_plain_search(spark, min_length):
    pick = random.Random(min_length)
    rows = [(k, invented(pick)) for k in range(400)]
    rows += [(400, fibonacci(9)), (401, "word " * 5000), (402, None), (403, ""), (404, " \n"), (405, "é É é É " * 4),
             (405, "same id"), (None, "no id " * 9), (406, "a" * 100_000)]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, runs int, id string")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
           for r in periodic_runs(documents, min_length).collect()]
    want = []
    for key, text in rows:
        w = (text or "").split()
        runs = [(0, 5000, 1)] if key == 401 else plain_runs(w, min_length)
        want.append((key, len(w), runs, without_repetitions(w, runs)))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
