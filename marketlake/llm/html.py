"""Main text of web pages, by a wrapper inferred for each host from all of its pages.

A page becomes the sequence of its text slots, each named by the blocks around it, such as
`body +article +p`, where a plus marks a block that opened since the text before. Runs that repeat
fold into groups. The sequences of one host are then aligned one after another into a single
expression without alternatives: what only some pages have becomes an optional group, what some
pages have several times becomes a repeated one. Every page is matched with the expression, which
tells for each group how much of its text changes from page to page. A page's article is the
block in which that changing text stands, with all that the block holds. Pages of several
templates share an expression without harm, as each page only goes by the groups it has.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)"
    r"|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html label legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"}
# Elements, and words in class, id or role, that mark text beside the article. On a block around
# the whole page or article such a word only tells what else is there, as in "has-sidebar".
AROUND_ALL = {"html", "body", "main", "article"}
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "label", "legend"}
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer discussion disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promoted promotion recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
CONTAINERS = {"html", "body", "div", "section", "center"}
LONGEST_GROUP = 6


def _aside_names(attributes: str) -> set[str]:
    """The names in class, id and role that hold a word for text beside the article, without digits."""
    names = [re.findall("[a-z]+", name) for own in MARKS.findall(attributes) for name in "".join(own).lower().split()]
    return {"-".join(words) for words in names if not ASIDE_WORDS.isdisjoint(words)}


def text_slots(page: str) -> list[tuple[str, str]]:
    """The page's blocks of text in order, each with the slot it stands in."""
    found: list[tuple[str, str]] = []
    names: list[str] = []
    labels: list[str] = []
    held: list[str] = []
    seen = 0  # how many of the open blocks were open at the text before

    def flush() -> None:
        nonlocal seen
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((" ".join([*labels[:seen], *("+" + label for label in labels[seen:])]), text))
            seen = len(labels)

    for match in TOKEN.finditer(page):
        name = match[3]
        if not name:
            token = match[0]
            if token[0] != "<" or token == "<":
                held.append(token)
            continue
        name = name.lower()
        if name not in BLOCKS:
            if name == "br":
                held.append(" ")
            continue
        flush()
        if match[2]:
            if name in names:
                at = len(names) - 1 - names[::-1].index(name)
                del names[at:], labels[at:]
                seen = min(seen, at)
            continue
        if name == "hr":
            continue
        if names and (names[-1] == "p" or (name in CLOSED_BY_NEXT and names[-1] == name)):  # a paragraph holds no other block
            names.pop(), labels.pop()
            seen = min(seen, len(names))
        words = _aside_names(match[4]) if match[4] and name not in AROUND_ALL else ()
        names.append(name)
        labels.append(".".join([name, *sorted(words)]))
    flush()
    return found


def runs(slots: list[str]) -> Iterator[tuple[int, int, int]]:
    """Start, length of the repeated unit, and end of each run that repeats at once."""
    at = 0
    while at < len(slots):
        for size in range(1, LONGEST_GROUP + 1):
            unit, end = slots[at : at + size], at + size
            while slots[end : end + size] == unit:
                end += size
            if end > at + size:
                break
        else:
            size, end = 1, at + 1
        yield at, size, end
        at = end


def fold(slots: list[str]) -> list[list]:
    """Fold runs that repeat at once into groups: [slots, repeated, optional]."""
    return [[slots[at : at + size], end > at + size, False] for at, size, end in runs(slots)]


def align(one: list[list], other: list[list]) -> list[list]:
    """The expression that covers both: common groups stay, groups of one side are optional."""
    keys = [["\n".join(group[0]) for group in side] for side in (one, other)]
    out: list[list] = []
    for kind, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2]] for x, y in zip(one[a:b], other[c:d])]
        else:
            for group in [*one[a:b], *other[c:d]]:
                if out and out[-1][0] == group[0]:
                    out[-1][1] = True
                else:
                    out.append([group[0], group[1], True])
    return out


def readable(wrapper: list[list]) -> str:
    """The wrapper as a regular expression over slots."""
    return " ".join("(" + ", ".join(slots) + ")" + ("*" if many and maybe else "+" if many else "?" if maybe else "") for slots, many, maybe in wrapper)


@lru_cache(4096)
def places(shape: str, wrapper: str) -> list[int]:
    """The group of the wrapper that each group of a page's shape matches.

    The wrapper holds every group of its pages. One that the alignment passes over, as its
    order differs, matches the nearest group of the same slots.
    """
    keys = [["\n".join(group[0]) for group in json.loads(side)] for side in (shape, wrapper)]
    out = [-1] * len(keys[0])
    for a, b, size in SequenceMatcher(None, *keys, autojunk=False).get_matching_blocks():
        out[a : a + size] = range(b, b + size)
    for i, key in enumerate(keys[0]):
        if out[i] < 0:
            near = out[i - 1] if i else 0
            out[i] = min((j for j, other in enumerate(keys[1]) if other == key), key=lambda j: abs(j - near))
    return out


def _beside(chain: list[tuple[str, int]], large: set[int]) -> bool:
    """Whether a slot stands in a menu, footer, form, advert, comment or the like.

    On a `large` block, a word within a longer name does not count, as in "with-sidebar".
    """
    inner = False
    for label, block in chain:
        tag, *names = label.split(".")
        if any("-" not in name or block not in large for name in names) or tag in ASIDE_TAGS or (tag == "header" and not inner):
            return True
        inner = inner or tag in ("article", "main")
    return False


def article(shape: list[list], weights: list[float]) -> list[list[bool]]:
    """For each group of a page's shape, which of its slots belong to the article.

    `weights` tells how much changing text each group holds. Article elements win over other
    blocks. Without one, the article is the innermost block with most of the changing text;
    the block around a main heading is not left for one inside it.
    """
    open_blocks: list[tuple[str, int]] = []
    numbers = count()
    chains, shares, sizes = [], [], {}
    for (slots, *_), weight in zip(shape, weights):
        for slot in slots:
            labels = slot.split(" ") if slot else []
            known = sum(label[0] != "+" for label in labels)
            del open_blocks[known:]
            open_blocks += [(label[1:], next(numbers)) for label in labels[known:]]
            chains.append(list(open_blocks))
            shares.append(weight / len(slots))
            for _, block in open_blocks:
                sizes[block] = sizes.get(block, 0.0) + shares[-1]
    large = {block for block, size in sizes.items() if 2 * size > sum(shares)}
    rows = [i for i, chain in enumerate(chains) if not _beside(chain, large)]
    inner = [i for i in rows if any(label.split(".")[0] in ("article", "main") for label, _ in chains[i])]
    total, depth = sum(shares[i] for i in rows), 0
    while rows and not inner:
        inside: dict[tuple[str, int], float] = {}
        for i in rows:
            if len(chains[i]) > depth:
                inside[chains[i][depth]] = inside.get(chains[i][depth], 0.0) + shares[i]
        best = max(inside, key=lambda block: inside[block], default=None)
        if best is None or inside[best] < 0.6 * total or best[0].split(".")[0] not in CONTAINERS or any(label.split(".")[0] == "h1" for label, _ in inside):
            break
        rows, depth = [i for i in rows if len(chains[i]) > depth and chains[i][depth] == best], depth + 1
    kept, flags = set(inner or rows), iter(range(len(chains)))
    return [[next(flags) in kept for _ in slots] for slots, *_ in shape]


@lru_cache(4096)
def _article_of(shape: str, wrapper: str, weights: tuple[float, ...]) -> list[list[bool]]:
    return article(json.loads(shape), [weights[at] for at in places(shape, wrapper)])


def _host(url):
    """The host of a URL; pages without one are a group of their own."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def _merged(expressions: DataFrame, *by: str) -> DataFrame:
    """Align all expressions of each key into one, reading them one at a time."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, wrapper = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, here = json.loads(row.wrapper), tuple(row[:-1])
                if here != key and key is not None:
                    yield pd.DataFrame([[*key, json.dumps(wrapper)]], columns=[*by, "wrapper"])
                wrapper = own if here != key else align(wrapper, own) if own != wrapper else wrapper
                key = here
        if key is not None:
            yield pd.DataFrame([[*key, json.dumps(wrapper)]], columns=[*by, "wrapper"])

    rows = expressions.select(*by, "wrapper")
    return rows.repartition(*by).sortWithinPartitions(*by, F.length("wrapper").desc(), "wrapper").mapInPandas(merge, rows.schema)


def wrappers(pages: DataFrame) -> DataFrame:
    """Per host: the `wrapper` of all its pages, and the `weights` of the wrapper's groups.

    A weight is the length of a group's text on a page, times the share of texts that differ.
    Pages that repeat another one of their host as a whole count once.
    """
    kind = pa.struct([("shape", pa.string()), ("texts", pa.list_(pa.struct([("text", pa.int64()), ("chars", pa.int64())])))])

    @F.arrow_udf("shape string, texts array<struct<text: bigint, chars: bigint>>")
    def folded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for page in batch:
                blocks = text_slots(page.as_py() or "")
                slots = [slot for slot, _ in blocks]
                texts = ["\n".join(text for _, text in blocks[at:end]) for at, _, end in runs(slots)]
                out.append({"shape": json.dumps(fold(slots)), "texts": [{"text": hash_of(text), "chars": len(text)} for text in texts]})
            yield pa.array(out, kind)

    @F.arrow_udf("array<int>")
    def placed(shapes: pa.Array, wrappers: pa.Array) -> pa.Array:
        return pa.array([places(*pair) for pair in zip(shapes.to_pylist(), wrappers.to_pylist())], pa.list_(pa.int32()))

    read = pages.select(_host(F.col("url")).alias("host"), folded("html").alias("page")).select("host", "page.*")
    read = written(read.withColumn("page", F.xxhash64("shape", "texts")).dropDuplicates(["host", "page"]), "page-slots")
    shapes = read.select("host", F.col("shape").alias("wrapper")).distinct()
    parts = shapes.groupBy("host").agg(F.ceil(F.sqrt(F.count("*"))).alias("parts"))
    dealt = shapes.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("wrapper"), "parts"))
    aligned = written(_merged(_merged(dealt, "host", "part"), "host"), "wrappers")
    groups = read.join(aligned, "host").select("host", F.explode(F.arrays_zip(placed("shape", "wrapper").alias("at"), "texts")).alias("g"))
    texts = groups.groupBy("host", F.col("g.at").alias("at"), F.col("g.texts.text").alias("text")).agg(F.count("*").alias("n"), F.max("g.texts.chars").alias("chars"))
    weights = texts.groupBy("host", "at").agg((F.sum("chars") / F.sum("n")).alias("weight"))
    known = weights.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("at", "weight"))).alias("known"))
    every = F.expr("transform(sequence(0, array_max(map_keys(known))), at -> coalesce(known[at], 0D))")
    return written(aligned.join(known, "host").select("host", "wrapper", every.alias("weights")), "weights")


def hash_of(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    return int(((data + np.uint64(1)) * (np.arange(len(data), dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) >> np.uint64(1))


def main_text(pages: DataFrame) -> DataFrame:
    """The pages with `text`, their article: its blocks in order, two line feeds between them.

    White space in a block becomes one space and character references are decoded. A page
    with no text, or a null `html`, has an empty text. Pages without a URL share a wrapper. An
    existing `text` is replaced; other columns stay, whatever their names.
    """

    @F.arrow_udf("string")
    def extracted(html: pa.Array, wrapper: pa.Array, weights: pa.Array) -> pa.Array:
        out = []
        for page, own, sizes in zip(html, wrapper.to_pylist(), weights.to_pylist()):
            blocks = text_slots(page.as_py() or "")
            slots = [slot for slot, _ in blocks]
            kept = _article_of(json.dumps(fold(slots)), own, tuple(sizes)) if blocks else []
            out.append("\n\n".join(blocks[i][1] for (at, size, end), flags in zip(runs(slots), kept) for i in range(at, end) if flags[(i - at) % size]))
        return pa.array(out, pa.string())

    rows = pages.select(F.struct("*").alias("row"), _host(F.col("url")).alias("host")).join(wrappers(pages), "host", "left")
    text = extracted("row.html", "wrapper", "weights").alias("text")
    own = [text if name == "text" else F.col("row")[name].alias(name) for name in pages.columns]
    return rows.select(*own, *([] if "text" in pages.columns else [text]))
