"""Token alignment against the two libraries on whole texts, without parts or remembered words."""

import collections
import hashlib
import random

import pytest
from marketlake.llm import alignment
from marketlake.llm.tokens import tokenizer_path

ODD = [None, "", " ", "  a  b ", "river stone", "river stone", "a\r\n b;\r x", "<s> <0x0A> <|endoftext|>x", "a literal ▁ mark", "日本語、テキスト", "½1,2 don't I'M\t　x", "\x00 🙂🙂"]


@pytest.fixture(scope="module")
def files():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def groups(text, files):
    """Groups of ids of both tokenizers, cut where both have a token's end."""
    from sentencepiece import SentencePieceProcessor

    own = alignment.aligner(*files)
    a = own.a.encode(f" {text or ''}", add_special_tokens=False).ids
    b = SentencePieceProcessor(model_file=files[1]).encode(text or "")
    data = f" {text}".encode()
    if not text or b"".join(own.b_bytes[i] for i in b) != data or b"".join(own.a_bytes[i] for i in a) != data:
        return []
    out, left, right = [], 0, 0
    new = ([], [])
    while a:
        if left <= right:
            new[0].append(a.pop(0))
            left += len(own.a_bytes[new[0][-1]])
        else:
            new[1].append(b.pop(0))
            right += len(own.b_bytes[new[1][-1]])
        while right < left and b:
            new[1].append(b.pop(0))
            right += len(own.b_bytes[new[1][-1]])
        if left == right:
            out.append(new)
            new = ([], [])
    return out


def test_alignment_equals_whole_texts(spark, files):
    made = random.Random(3)
    signs = ["a", "b", " ", " ", "\n", "'", "s", "é", "日", "1", ".", ",", "\r", ";", "ing", "　", "<|endoftext|>"]
    texts = ODD + ["".join(made.choices(signs, k=made.randint(1, 30))) for _ in range(300)]
    rows = [(i if i else None, text, 1.5, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_a double, key string")
    found = {row.doc_id: row for row in alignment.align(docs, *files).collect()}
    aligned = [groups(text, files) for text in texts]
    count = collections.Counter((a[-1], b[-1]) for own in aligned for a, b in own)
    highest = collections.defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    assert len(found) == len(texts)
    for (doc_id, text, *_), own in zip(rows, aligned):
        links = [count[a[-1], b[-1]] for a, b in own]
        best = sum(n == highest[b[-1]] for n, (_, b) in zip(links, own))
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        wanted = (doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own), best, sum(links), hashlib.sha256(text.encode()).hexdigest() if own else "")
        assert tuple(found[doc_id]) == wanted


def test_long_texts_without_spaces(files):
    text = "日本語のテキスト、これは" * 4000
    own = alignment.Aligner(*files)
    [(n_a, n_b, checksum, _)] = own.align_all([text])
    whole = groups(text, files)
    assert len(own.parts_of(text)) > 1 and not own.known
    assert (n_a, n_b) == (sum(len(a) for a, _ in whole), sum(len(b) for _, b in whole))
    assert checksum == hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in whole).encode()).hexdigest()


def test_no_texts(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), *files).count() == 0
    assert [tuple(row)[1:] for row in alignment.align(spark.createDataFrame([(1, None)], "doc_id bigint, text string"), *files).collect()] == [(0, 0, 0, 0, 0, 0, "")]
