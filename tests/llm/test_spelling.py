"""Spelling variants against a comparison of all pairs of made-up words."""

import random

import pytest
from marketlake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def brute_force(counts):
    out = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        best = min(near, default=None)
        found = best and -best[0] >= 10 * n
        out[word] = [best[1] if found else None, None, n, len(near), -best[0] if found else None]
    for word in out:
        last = word
        while out[last][0]:
            last = out[last][0]
        out[word][1] = last
    return {(word, *found) for word, found in out.items()}


@pytest.mark.parametrize("block", [spelling.BLOCK, 16])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "ROWS", 100)
    made = random.Random(block)
    words = {"".join(made.choices("abé", k=made.randint(2, 8))) for _ in range(500)} | {"winter", "wintr", "wint", "summer", "summers", "x" * 300, "x" * 301, "ÿÿÿÿÿÿÿ", "ÿÿÿÿÿÿ"}
    counts = {word: 10 ** made.randint(0, 5) * made.randint(1, 3) for word in words}
    found = spelling.variants(spark.createDataFrame([(n, word, "x") for word, n in counts.items()], "n bigint, word string, form string"))
    assert {tuple(row) for row in found.collect()} == brute_force(counts)


def test_words_of_texts(spark):
    texts = [("Straße, straße ÉCOLE",), (None,), ("",), ("1 ... 日本",), ("don't a×b÷c " + "y" * 50_000,)]
    docs = spark.createDataFrame(texts, "text string")
    words = docs.select(spelling.letter_runs(docs["text"]).alias("words"))
    assert [row.words for row in words.collect()] == [["straße", "straße", "École"], None, [], [], ["don", "t", "a×b÷c", "y" * 50_000]]
    counted = spelling.word_counts(words.selectExpr("explode(words) word"), 5, 2)
    assert [tuple(row) for row in counted.collect()] == [("straße", 2)]


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert spelling.variants(empty).count() == 0
