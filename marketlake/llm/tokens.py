"""Token ids and counts of whole documents, huge ones included, in bounded memory.

A token never reaches from a character that is not white space into following white space.
Nor does it join a Latin letter to a following full stop, comma or the like. So a text may be
cut there, and its parts encoded apart give the ids of the whole. Ordinary texts are encoded in
such parts, which repeat often and are remembered. Huge documents are encoded in overlapping
chunks with offsets; two neighbours are spliced at a token end that both agree on and that lies
before white space, well inside the overlap. Where the overlap has none, it is widened, at last
to the whole of both chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that tokenizers' patterns count as white space.
SPACE = "\\t-\\r \x85\xa0  -     　"
# Latin letters that stay letters when a tokenizer composes or lowers them, unlike the dotted capital I.
LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
PART = re.compile(f"[{SPACE}]*[{LETTER}]++(?![^{SPACE}.,;:!?])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
STABLE = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
MARGIN = 64  # longer than any special token, which a chunk's edge could cut
REMEMBERED = 800_000  # parts of up to LONGEST_REMEMBERED characters, in all at most about 250 MB
LONGEST_REMEMBERED = 32
JOINED = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(path: str, chunk: int = 1 << 15) -> Encoder:
    """One encoder per file and Python process; texts of more than `chunk` characters are spliced."""
    return Encoder(path, chunk)


class Encoder:
    """Encodes whole texts to ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str, chunk: int = 1 << 15, overlap: int = 512):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.chunk, self.overlap = chunk, overlap
        exact = [(token.content, i) for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special and not (token.lstrip or token.rstrip or token.single_word or token.normalized)]
        self.separator = exact[0] if exact else None
        self.parts: dict[str, bytes] = {}
        self.widened = 0

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, a few texts at a time."""
        out = []
        for start in range(0, len(texts), 256):
            group = texts[start : start + 256]
            cut = [PART.findall(text) if len(text) <= self.chunk else None for text in group]
            if len(self.parts) > REMEMBERED:
                self.parts.clear()
            new = list(set().union(*(own for own in cut if own)).difference(self.parts))
            for first in range(0, len(new), 4096):
                self._remember(new[first : first + 4096], JOINED if self.separator else 1)
            ids = self.parts.__getitem__
            out += [b"".join(map(ids, own)) if own is not None else b"".join(self.spliced(text)) for text, own in zip(group, cut)]
            for part in new:  # text without white space, as in Chinese, makes parts that are long and don't repeat
                if len(part) > LONGEST_REMEMBERED:
                    del self.parts[part]
        return out

    def _remember(self, parts: list[str], joined: int) -> None:
        """Encode parts, several in one string, as each string has a price of its own.

        A special token separates them: the library encodes what stands between special tokens
        apart. Parts that hold that token themselves are told by the count and encoded singly.
        """
        mark, mark_id = self.separator or ("", -1)
        groups = [parts[at : at + joined] for at in range(0, len(parts), joined)]
        encodings = self.tokenizer.encode_batch_fast([mark.join(group) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encodings):
            ids = np.array(encoding.ids, "<u4")
            cuts = (4 * np.flatnonzero(ids == mark_id)).tolist() if joined > 1 else []
            if len(cuts) != len(group) - 1:
                self._remember(group, 1)
                continue
            whole = ids.tobytes()
            for part, start, end in zip(group, [0, *(cut + 4 for cut in cuts)], [*cuts, len(whole)]):
                self.parts[part] = whole[start:end]

    def _chunk(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk and where each token ends in the whole text."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return np.array(encoding.ids, "<u4"), np.array([stop for _, stop in encoding.offsets], np.int64) + start

    def spliced(self, text: str) -> Iterator[bytes]:
        """Ids of a huge text, in pieces."""
        start, end = 0, min(self.chunk, len(text))
        ids, ends = self._chunk(text, start, end)
        while end < len(text):
            width, further = self.overlap, min(end + self.chunk, len(text))
            while True:
                begin = max(end - width, start)
                if begin == start:
                    ids, ends = self._chunk(text, start, further)
                    break
                next_ids, next_ends = self._chunk(text, begin, further)
                places = [m.start() for m in STABLE.finditer(text, begin + MARGIN, end - MARGIN)]
                common = np.intersect1d(np.intersect1d(places, ends), next_ends)
                if len(common):
                    place = int(common[len(common) // 2])
                    yield ids[: np.searchsorted(ends, place, side="right")].tobytes()
                    kept = np.searchsorted(next_ends, place, side="right")
                    ids, ends, start = next_ids[kept:], next_ends[kept:], place
                    break
                width, self.widened = 4 * width, self.widened + 1
            end = further
        yield ids.tobytes()


def token_counter(path: str) -> Callable[[Column], Column]:
    """A column function: text to its number of tokens, none added (null as empty)."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(path)
        for texts in batches:
            counts = []
            for start in range(0, len(texts), 256):
                group = [text or "" for text in texts.slice(start, 256).to_pylist()]
                counts += [len(ids) // 4 for ids in own.encode_all(group)]
            yield pa.array(counts, pa.int64())

    return counted
