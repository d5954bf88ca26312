"""Packing: an exact round trip through the tokenizer, and cuts against a plain search."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from accountlens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def invented_texts():
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdeéßñ'", k=pick.randint(1, 9))) + pick.choice(("", "", "", ".", "?!", ",")) for _ in range(900)]
    texts = [pick.choice((" ", "\n", " \t ")).join(pick.choices(words, k=pick.randint(0, 700))) for _ in range(300)]
    return [*texts, None, "", " \n", "x" * 30_000, "Don't I'LL <|endoftext|> 3.14 é ́ end", "no sentence " * 4000, "日本語。" * 900]


def test_pieces_give_back_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "PLAN_TOKENS", 20_000)
    monkeypatch.setattr(packing, "OPEN_TOKENS", 5_000)
    texts = invented_texts()
    rows = [(k, t, 0, "x") for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, start int, ids string").coalesce(2)
    pieces = packing.pack(documents, TOKENIZER).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for k, text in enumerate(texts):
        own = sorted(by_document[k], key=lambda p: p.start)
        want = encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(want)}
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        total = sum(p.length for p in own)
        assert total <= 2048
        padding += 0 if total & (total - 1) == 0 else 2048 - total
    assert padding < 0.02 * sum(p.length for p in pieces)


@pytest.mark.parametrize("seed", range(20))
def test_cuts_cost_as_little_as_those_of_a_plain_search(seed):
    pick, length, costs = random.Random(seed), 32, packing.Costs()
    at = np.cumsum([0] + [pick.randint(1, 20) for _ in range(60)])
    price = np.array([0] + [pick.choice((0, 2, 16)) for _ in range(60)], float)

    def window(i, j):
        size = at[j] - at[i]
        return (0 if size & (size - 1) == 0 else length - size) + price[j] + costs.sequence

    best = [0.0]
    for j in range(1, len(at)):
        best.append(min(best[i] + window(i, j) for i in range(j) if at[j] - at[i] <= length))
    places = [int(np.flatnonzero(at == c)[0]) for c in packing.best_cuts(at, price, length, costs)]
    assert sum(window(i, j) for i, j in zip(places, places[1:])) == pytest.approx(best[-1])


def test_no_rows(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []
