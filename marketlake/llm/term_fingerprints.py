"""Document fingerprints from terms of middling rarity.

Very common terms say nothing about a document, very rare ones are often slips that an edit
changes. The lexicon keeps the terms whose document frequency lies in a band; near copies
count about once in it, or the terms of a large group of them would all look common. A fingerprint
hashes, for each of several random parts of the lexicon, the sorted distinct terms that the
document has of it; an edit changes only the parts that it touches. All steps are column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import written

TERM_BITS = 17
EMPTY = 43  # what `_digest` gives for no terms


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-@\[-`{-\x7f]+")


def terms(text: Column) -> Column:
    """Distinct terms of a text as numbers below 2^17: runs of letters and digits, any case.

    Only ASCII signs and white space part terms.
    """
    return F.array_distinct(F.transform(_words(text), lambda word: F.hash(word).bitwiseAND((1 << TERM_BITS) - 1)))


def _sketch(text: Column) -> Column:
    """The least and the greatest hash of a text's runs of five words, which most near copies share."""
    runs = lambda words: F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))), lambda at: F.xxhash64(F.slice(words, at, 5)))
    # Arrays of one element bind the words and the runs to names, so that they are found once.
    hashes = F.transform(F.array(_words(text)), runs)
    return F.transform(hashes, lambda own: F.xxhash64(F.array_min(own), F.array_max(own)))[0]


def _digest(value: Column) -> Column:
    """16 bits of a hash, never zero."""
    return F.hash(value).bitwiseAND(0xFFFF).bitwiseOR(1)


def lexicon(docs: DataFrame, least: float = 0.005, most: float = 0.2) -> list[int]:
    """Terms that between `least` and `most` of all documents hold, counted over all of them.

    Documents with one sketch share a single count, so near copies weigh about as much as one text.

    A document has a limited number of terms, so at most (mean terms per document) / `least`
    terms can be that frequent, however large the corpus is.
    """
    sketched = docs.select("text", _sketch(F.col("text")).alias("sketch"))
    groups = written(sketched.groupBy("sketch").agg(F.count("*").alias("n")), "sketches")
    weighed = sketched.join(groups.where("n > 1"), "sketch", "left").select(terms(F.col("text")).alias("terms"), (1 / F.coalesce("n", F.lit(1))).alias("weight"))
    counts = weighed.select(F.explode("terms").alias("term"), "weight").groupBy("term").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
    n = groups.count()
    # Sums of fractions are rounded, so that their order can't decide.
    held = F.round("weight", 6).between(least * n, most * n) & (F.col("n") >= 2)
    return sorted(row["term"] for row in counts.where(held).select("term").collect())


def fingerprint(text: Column, chosen: list[int], parts: int = 64, spread: int = 2) -> Column:
    """One number for each random part of the lexicon: the hash of the text's terms in it.

    A part holds one in `parts` * `spread` of the lexicon's terms, few enough that an edit
    leaves some parts alone. Equal texts have equal fingerprints. A text without any term in
    the parts is told by all its terms instead, and one that has none in the parts at all by
    hashes of the text itself.
    """
    flags = [0] * (1 << (TERM_BITS - 5))
    for term in chosen:
        if term % (parts * spread) < parts:
            flags[term >> 5] |= 1 << (term & 31)
    table = F.expr(f"array({','.join(f'{flag}L' for flag in flags)})")
    listed = lambda term: F.call_function("shiftright", F.get(table, F.shiftright(term, 5)), term.bitwiseAND(31)).bitwiseAND(1) == 1
    numbers = F.sequence(F.lit(0), F.lit(parts - 1))
    by_part = lambda own: F.transform(numbers, lambda part: _digest(F.filter(own, lambda term: F.pmod(term, F.lit(parts * spread)) == part)))
    whole = F.transform(numbers, lambda part: F.hash(F.coalesce(text, F.lit("")), part).bitwiseAND(0xFFFF).bitwiseOR(1))
    # An array of one element binds the terms to a name, so that they are found once, not once a part.
    known = F.array(F.array_sort(F.filter(terms(text), listed)))
    every = F.array(F.array_sort(F.filter(terms(text), lambda term: F.pmod(term, F.lit(parts * spread)) < parts)))
    told = lambda found: F.transform(found, lambda own: F.when(F.size(own) > 0, by_part(own)))[0]
    return F.coalesce(told(known), told(every), whole)


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes, 0 to 1, among the parts of which either document has terms."""
    agree = F.zip_with(one, other, lambda a, b: F.when((a == EMPTY) & (b == EMPTY), None).otherwise(F.when(a == b, 1).otherwise(0)))
    held = F.filter(agree, lambda hit: hit.isNotNull())
    return F.coalesce(F.aggregate(held, F.lit(0), lambda n, hit: n + hit) / F.size(held), F.lit(0.0))


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(hashes, lambda part: F.lpad(F.hex(part), 4, "0")), "")
