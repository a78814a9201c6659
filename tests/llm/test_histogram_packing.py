"""Packing by a plan over all lengths: tokens, places and the number of sequences."""

import collections

import numpy as np
import pytest
from marketlake.llm import histogram_packing
from marketlake.llm.tokens import tokenizer_path

TEXTS = [None, "", "  ", "river stone", "river stone", "River don't <|endoftext|> É é 日本 ½", "cloud " * 50, "a b c d e f g h", "x" * 70 + " y", "Σς İI ŉ é"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path("word_bpe_49k.json")


def test_pieces_hold_all_tokens_and_sequences_are_gapless(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(TEXTS * 3)], "doc_id bigint, text string, part int, n string").repartition(4)
    found = histogram_packing.pack(docs, tokenizer, 16).collect()
    pieces = collections.defaultdict(list)
    for row in sorted(found, key=lambda row: row.piece):
        assert row.piece * 16 == row.start and len(row.ids) == 4 * row.length
        pieces[row.doc_id].append(row)
    assert all(row.length == 16 for rows in pieces.values() for row in rows[:-1])
    for i, text in enumerate(TEXTS * 3):
        ids = np.frombuffer(b"".join(row.ids for row in pieces[i]), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    filled = collections.defaultdict(int)
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 16
    assert len(filled) == -(-sum(filled.values()) // 16)


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_every_piece_once_and_little_room_is_lost(seed):
    random = np.random.default_rng(seed)
    pieces = np.bincount(random.integers(1, 257 if seed % 2 else 90, 5000) * (seed + 1) % 257, minlength=257)
    pieces[0] = 0
    groups = histogram_packing.plan(pieces, 256)
    used = np.zeros_like(pieces)
    for lengths, copies in groups:
        assert sum(lengths) <= 256
        np.add.at(used, lengths, copies)
    assert (used == pieces).all()
    assert sum(copies for _, copies in groups) <= 1.02 * pieces @ np.arange(257) / 256 + 1


def test_best_fit_in_runs_equals_best_fit_of_single_pieces():
    from marketlake.llm import packing

    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, 65, 300)
        groups = histogram_packing.best_fit(np.bincount(lengths, minlength=65), 64)
        assert sum(copies for _, copies in groups) == packing.best_fit(lengths, 64)[2]


def test_knapsack_finds_the_best_set():
    prices = np.array([0, 1, 5, 6.5, 7, 0, 0, 9.9])
    assert sorted(histogram_packing.knapsack(prices, np.array([1, 2, 3, 4, 7]), 7)) == [3, 4]


def test_no_documents(spark, tokenizer):
    assert histogram_packing.pack(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer).count() == 0
