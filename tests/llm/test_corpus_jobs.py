"""Corpus jobs on small made-up rows, nulls, repeats, ties and empty tables included."""

import math
import os
import random

import numpy as np
import pytest
from marketlake.llm import components as graph
from marketlake.llm import html, language, mixing, near_copies, near_vectors, packing, quality, term_fingerprints, tokens, toxicity
from marketlake.llm.components import components
from pyspark.sql import functions as F

WORDS = "river stone cloud green paper light motor field table glass winter garden letter window silver animal bridge circle".split()
DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, texts, extra="score double, key string, lows string"):
    """Documents with columns whose names the jobs use themselves."""
    rows = [(i, text, None, None if i % 5 == 0 else f"s{i % 2}", None, 0.5, "x", "y") for i, text in texts]
    return spark.createDataFrame(rows, f"{DOC}, {extra}")


def runs(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""}


def test_near_copies_equal_brute_force(spark):
    base = prose(1, 90)
    changed = base.replace("river", "ocean", 1)
    texts = [*enumerate([base, base, base.upper() + "!", changed, prose(2), None, "", "one two", "One, two", "...", prose(3, 4000)]), (20, base), (20, prose(2) + " end"), (21, None)]
    found = {(r["doc_id"], r["class_id"], r["n_links"]) for r in near_copies.near_copies(documents(spark, texts)).collect()}
    sets = [runs(text) for _, text in texts]
    links = [[j for j in range(len(texts)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(texts))]
    wanted = set()
    for i, (doc_id, _) in enumerate(texts):
        seen, new = {i}, [i]
        while new:
            new = [k for j in new for k in links[j] if k not in seen and not seen.add(k)]
        wanted.add((doc_id, min(texts[j][0] for j in seen), len(links[i])))
    assert found == wanted
    assert near_copies.near_copies(documents(spark, texts).limit(0)).count() == 0


def test_large_groups_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    base = prose(5, 200).split()
    texts = [(i, " ".join([*base[:i], f"w{i}", *base[i + 1 :]])) for i in range(30)]
    found = near_copies.near_copies(documents(spark, texts)).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 29)}


def test_a_passage_in_unlike_documents_causes_no_comparisons(spark, monkeypatch):
    compared = []
    deal = near_copies.dealt
    monkeypatch.setattr(near_copies, "dealt", lambda rows, *rest: compared.append(rows.count()) or deal(rows, *rest))
    passage = prose(7, 100)
    texts = [(i, f"{passage} " + " ".join(f"w{i}x{k}" for k in range(50))) for i in range(1000)]
    texts += [(1000 + i, f"{text} more") for i, text in texts[:20]]
    found = near_copies.near_copies(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == {(i, i % 1000, int(i % 1000 < 20)) for i, _ in texts}
    assert sum(compared) < 500


def test_close_copies_do_not_hide_that_weak_pairs_are_missed(spark):
    base = prose(6, 200).split()
    texts = [(i, " ".join([*base[:i], f"w{i}", *base[i + 1 :]])) for i in range(60)]
    for i in range(100, 220, 2):  # pairs that share 90 of 110 runs
        own = prose(i, 104).split()
        texts += [(i, " ".join(own)), (i + 1, " ".join([*own[:20], "x", *own[21:60], "y", *own[61:]]))]
    found = near_copies.near_copies(documents(spark, texts)).where("doc_id >= 100").collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == {(i, i - i % 2, 1) for i in range(100, 220)}


def test_weak_pairs_need_no_second_pass(spark, monkeypatch):
    labels, write = [], near_copies.written
    monkeypatch.setattr(near_copies, "written", lambda rows, label: labels.append(label) or write(rows, label))
    own = prose(8, 104).split()  # the pair shares 90 of 110 runs, few enough to be missed by long prefixes
    texts = [(1, " ".join(own)), (2, " ".join([*own[:20], "x", *own[21:60], "y", *own[61:]])), (3, " ".join(own))]
    found = near_copies.near_copies(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == {(1, 1, 2), (2, 1, 2), (3, 1, 2)}
    assert labels.count("word-runs") == 1


def test_stars_are_components_without_a_round(spark, monkeypatch):
    labels, write = [], graph.written
    monkeypatch.setattr(graph, "written", lambda rows, label: labels.append(label) or write(rows, label))
    edges = spark.createDataFrame([(1, 2), (3, 1), (1, 3), (5, 9)], "a bigint, b bigint")
    assert {(r["node"], r["component"]) for r in components(edges).collect()} == {(1, 1), (2, 1), (3, 1), (5, 5), (9, 5)}
    assert "stars" not in labels


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7), (200, 200), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.03 * rng.standard_normal(16)], i % 2) for i in range(150)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] + [1.0] * 15, 0), (203, rows[0][1], None), (204, rows[0][1], 0), (204, rows[0][1], 0), (205, [], 1), (206, [1.0, None], 1), (207, rows[0][1][:8], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    found = near_vectors.linked_vectors(table, leaf=16).collect()
    usable = rows + [odd[4], odd[5]]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for *_, label in usable])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    wanted = sorted([(row[0], int(line.sum()) - 1) for row, line in zip(usable, linked)] + [(row[0], 0) for row in odd if row[0] != 204])
    assert sorted((r["vec_id"], r["n_links"]) for r in found) == wanted
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert near_vectors.linked_vectors(table.limit(0)).count() == 0


def around(rng, centre, n, spread=0.01):
    """Made-up vectors close to a centre."""
    return [[float(x) for x in centre + spread * rng.standard_normal(len(centre))] for _ in range(n)]


def test_dense_groups_of_vectors_that_touch_are_one(spark):
    rng = np.random.default_rng(3)
    one, side = np.eye(16)[:2]
    vectors = around(rng, one, 40) + around(rng, 0.99 * one + 0.14 * side, 40)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T
    assert (np.sort(cosine[:40, :40], axis=1)[:, -11] > cosine[:40, 40:].max(axis=1)).all()
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in near_vectors.linked_vectors(table).collect()}
    assert found == {i: (0, int((line >= 0.98).sum()) - 1) for i, line in enumerate(cosine)}


def test_a_dense_group_does_not_hide_that_pairs_of_vectors_are_missed(spark):
    rng = np.random.default_rng(4)
    vectors = around(rng, rng.standard_normal(32), 200)
    for _ in range(100):  # pairs at cosine 0.981
        one, other = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        vectors += [one.tolist(), (0.981 * one + (1 - 0.981**2) ** 0.5 * other).tolist()]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    found = near_vectors.linked_vectors(table, trees=1, leaf=4).where("vec_id >= 200").collect()
    assert {(r["vec_id"], r["component_id"], r["n_links"]) for r in found} == {(i, i - i % 2, 1) for i in range(200, 400)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_spliced_ids_equal_whole_encoding(name):
    own = tokens.Encoder(tokens.tokenizer_path(name), chunk=600, overlap=140)
    texts = ["", prose(1, 900), "字" * 2000, " " * 1500, "<|endoftext|> a<|endoftext|>b" * 60, "it's   é \x1c! " * 200, "a" * 1500 + " b" * 700]
    texts += ["Stop, it's x². (a).b,c! e\u0301. n.\u0303 v2.0 'S. don't:'re ü,; <|endoftext|>.a", "one. <|endoftext|> two", "I'm.I'll, we'd!'d İ. \u0958."]
    for text in texts:
        assert own.encode_all([text])[0] == np.array(own.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert own.widened > 0


def test_texts_without_spaces_are_not_remembered():
    own = tokens.Encoder(tokens.tokenizer_path("word_bpe_49k.json"))
    texts = ["".join(random.Random(i).choices("山水火木金土日月", k=2000)) for i in range(20)]
    for text in texts:
        assert own.encode_all([text, "two words"])[0] == np.array(own.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert set(own.parts) == {"two", " words"}


def test_token_counts_and_packing_keep_every_token(spark):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    texts = [(i, prose(i, 5 + 37 * i)) for i in range(40)] + [(50, None), (51, ""), (3, prose(3, 9))]
    docs = documents(spark, texts)
    own = tokens.Encoder(path)
    wanted = sorted((i, own.encode_all([text or ""])[0] + b"\x01\0\0\0") for i, text in texts)
    pieces = packing.pack(docs, path, size=128).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(p["ids"]) == 4 * p["length"]
        whole.setdefault((p["doc_id"], p["doc_tokens"]), []).append(bytes(p["ids"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert sorted((i, b"".join(own)) for (i, _), own in whole.items()) == wanted
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack(docs.limit(0), path).count() == 0
    counts = {r["n"] for r in docs.where("doc_id >= 50").select(tokens.token_counter(path)("text").alias("n")).collect()}
    assert counts == {0}


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array([60, 50, 45, 40, 30, 5, 100, 100])
    sequence, offset, count = packing.best_fit(lengths, 100)
    assert count == 5 and sequence[3] == sequence[0] and offset[3] == 60 and sequence[2] == sequence[1] and sequence[5] == sequence[1]


def test_mixing_reaches_the_target_shares(spark):
    docs = documents(spark, [(i, prose(i, 20)) for i in range(3000)] + [(1, None), (2, "")])
    mixed = mixing.mix(docs, {"s0": 3.0, "s1": 1.0})
    assert mixed.columns == docs.columns
    sizes = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert None not in sizes and abs(sizes["s0"] / sizes["s1"] - 3) < 0.4
    copies = [r["count"] for r in mixed.where("source = 's0'").groupBy("doc_id", "text").count().collect()]
    rate = mixing.rates(docs, {"s0": 3.0, "s1": 1.0}).where("source = 's0'").first()["rate"]
    twice = docs.where("source = 's0'").count() * math.exp(-rate) * rate**2 / 2
    assert abs(copies.count(2) - twice) < 5 * twice**0.5
    assert mixing.mix(docs.limit(0)).count() == 0


def test_quality_and_toxicity_find_held_out_rows(spark):
    # Made-up junk and insults.
    texts = [(i, prose(i) + (" grumblefool" if i % 3 == 0 else "") if i % 4 else prose(i).replace(" ", "### ")) for i in range(400)]
    docs = documents(spark, texts + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0 and i % 4 > 0)) for i, _ in texts] + [(5, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    known = labels.where("doc_id < 300")
    good, bad = quality.scorer(quality.train(docs, known)), toxicity.scorer(toxicity.train(docs, known))
    found = docs.select("doc_id", good("text").alias("good"), bad("text").alias("bad")).collect()
    assert all(0 <= r["good"] <= 1 and 0 <= r["bad"]["score"] <= 1 for r in found)
    later = [r for r in found if 300 <= r["doc_id"] < 900]
    assert all((r["good"] >= 0.3) == (r["doc_id"] % 4 > 0) for r in later)
    assert all((r["bad"]["score"] >= 0.5) == (r["doc_id"] % 3 == 0 and r["doc_id"] % 4 > 0) for r in later)
    empty = quality.scorer(quality.train(docs, labels.limit(0)))
    assert docs.select(empty("text").alias("p")).where("p between 0 and 1").count() == 402


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    rows = [(i, np.unique(rng.integers(1, 40, 12)).astype(np.uint64), None, i % 3 == 0) for i in range(500)]
    rows = [(i, np.unique(np.append(t, 99) if bad else t), None, bad) for i, t, _, bad in rows]
    rows = [(i, t, np.ones(len(t)), bad) for i, t, _, bad in rows]
    index = toxicity.build_index(rows, least_z=-100)
    for _, terms, counts, _ in rows[:40]:
        at, weight = index.vector(terms, counts)
        exact = np.sort(index.vectors[:, at] @ weight)[::-1][: index.neighbours]
        assert np.allclose(index.nearest(at, weight)[1], exact)


def test_language_of_texts(spark):
    # Made-up texts of two invented languages.
    texts = {"aa": lambda i: prose(i), "bb": lambda i: prose(i).translate(str.maketrans("aeiourst", "öüyxqzkv"))}
    rows = [(i, make(i), lang) for lang, make in texts.items() for i in range(40)]
    profiles = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert {(lang, profiles.predict(make(500))[0]) for lang, make in texts.items()} == {("aa", "aa"), ("bb", "bb")}
    docs = documents(spark, [(1, None), (2, "12 !"), (3, prose(7, 100_000))])
    found = [(r["doc_id"], r["f"]["lang"]) for r in docs.select("doc_id", language.identifier(profiles)("text").alias("f")).collect()]
    assert sorted(found) == [(1, "und"), (2, "und"), (3, "aa")]
    # Made-up text of a third language, in letters that the others don't use.
    near = {make(600)[:size]: True for make in texts.values() for size in (5, 40, 400)} | {prose(8).translate(str.maketrans("aeiourstln", "бвгджзклмн")): False}
    assert {text: profiles.predict(text)[2] for text in near} == near


def test_main_text_without_and_with_article_element(spark):
    def page(i, inner):
        return f"<html><head><title>t</title></head><body><nav><ul><li>Home<li>More</ul></nav><div class='cookie-notice'>We use</div>{inner}<footer>end {i}</footer></body></html>"

    def plain(i):
        side = "<div class=comments><p>Nice!</p></div>" if i % 2 else ""
        return page(i, f"<div class=x><h1>T &amp; {i}</h1><p>{prose(i)} <b>bold</b>\n\n x<p>second {i}</div>{side}")

    rows = [(i, "http://a.example/x", plain(i), "old") for i in range(20)]
    rows += [(50, "//b.example", page(1, "<article><h1>A</h1><form>f</form><p>one<br>two</p></article>"), "old"), (51, None, None, "old"), (52, None, "", "old"), (53, "x", "just text", "old")]
    found = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()}
    assert found[3] == f"T & 3\n\n{prose(3)} bold x\n\nsecond 3"
    assert found[50] == "A\n\none two" and found[51] == found[52] == "" and len(found) == 24


def test_main_text_inside_blocks_whose_class_names_what_is_beside(spark):
    side = "<div class=sidebar><p>Other news</p></div>"
    pages = [
        f"<body class='has-sidebar'><article class='post comments-open'><h1>A</h1><p>{prose(1)}</p></article>{side}</body>",
        f"<body><div class='content with-sidebar'><h1>A</h1><p>{prose(1)}</p></div>{side}</body>",
    ]
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    found = html.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {(r["page_id"], r["text"]) for r in found} == {(i, f"A\n\n{prose(1)}") for i in range(2)}


def test_main_text_keeps_every_block_whatever_a_host_repeats(spark):
    menu = "<div><a href=/>Start</a> <a href=/n>News</a></div>"

    def framed(inner):
        return f"<html><body>{menu}{inner}<footer>end</footer></body></html>"

    def text(i, title):
        return [title, prose(i), "Quoted", prose(i + 500, 30)]

    def body(blocks):
        return f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p><blockquote>{blocks[2]}</blockquote><p>{blocks[3]}</p>"

    pages = {}
    for i in range(12):
        pages[i] = "titles", text(i, "Weekly report"), "<div>{}</div>"
        pages[100 + i] = "templates", text(i, f"T{i}"), "<article>{}</article>" if i % 2 else "<div>{}</div>"
        pages[200 + i] = "copies", text(1, "Same"), "<div>{}</div>"
        pages[300 + i] = "mixed", text(1 if i < 10 else i, "Same"), "<section><div>{}</div></section>" if i < 10 else "<div>{}</div>"
    rows = [(i, f"http://{host}.example/{i}", framed(block.format(body(own))), "kept", "too") for i, (host, own, block) in pages.items()]
    found = html.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, wrapper string"))
    assert found.columns == ["page_id", "url", "html", "host", "wrapper", "text"]
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: "\n\n".join(own) for i, (_, own, _) in pages.items()}
    assert {(r["host"], r["wrapper"]) for r in found.collect()} == {("kept", "too")}
    assert html.main_text(found.limit(0)).count() == 0


def test_wrapper_resolves_mismatches():
    one, other = html.fold(["a", "b", "b", "c"]), html.fold(["a", "b", "d", "e", "d", "e", "c"])
    assert html.readable(html.align(one, other)) in ("(a) (b)+ (d, e)* (c)", "(a) (b)* (b)? (d, e)* (c)", "(a) (b)* (d, e)* (c)")


def test_fingerprints(spark):
    texts = [(i, prose(i % 50, 40) + f" rare{i % 50}") for i in range(100)] + [(200, None), (201, ""), (202, "zz")]
    docs = documents(spark, texts)
    chosen = term_fingerprints.lexicon(docs, 0.01, 0.9)
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("print", term_fingerprints.fingerprint(F.col("text"), chosen))
    rows = own.collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r["text"], set()).add(tuple(r["print"]))
    assert all(len(prints) == 1 for prints in by_text.values()) and len(by_text) == 52


def test_fingerprints_of_a_large_group_of_near_copies_are_alike(spark):
    # Made-up words: 100 near copies of one text among 200 unlike ones.
    base = [f"shared{k}" for k in range(120)]
    texts = [(i, " ".join([*base[:i], f"edit{i % 20}", *base[i + 1 :]])) for i in range(100)]
    texts += [(i, " ".join(f"word{random.Random(i * 1000 + k).randrange(2000)}" for k in range(60))) for i in range(100, 300)]
    docs = documents(spark, texts)
    own = docs.select("doc_id", term_fingerprints.fingerprint(F.col("text"), term_fingerprints.lexicon(docs)).alias("print")).where("doc_id < 100")
    near = own.alias("a").join(own.alias("b"), F.expr("b.doc_id = a.doc_id + 1")).select(term_fingerprints.likeness(F.col("a.print"), F.col("b.print")).alias("near"))
    assert near.agg(F.avg("near")).first()[0] > 0.8
    few = documents(spark, [(1, " ".join(base)), (2, " ".join([*base[:-1], "edit"]))]).select(term_fingerprints.fingerprint(F.col("text"), []).alias("print"))
    one, other = (row["print"] for row in few.collect())
    assert sum(a == b for a, b in zip(one, other)) >= 60


def test_near_copies_stage_keeps_every_text(spark):
    import corpus_pipeline

    a, b, c = prose(1), prose(2), prose(3)
    docs = spark.createDataFrame([(1, a, 7), (1, b, 7), (3, b, 7), (None, c, 7), (None, c, 7), (None, a, 7), (5, None, 7)], "doc_id bigint, text string, kept int")
    found = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(str(row.text) for row in found) == sorted([a, b, c, "None"]) and {row.kept for row in found} == {7}


def test_near_copies_without_ids_are_linked(spark):
    near = prose(1, 90).replace("river", "ocean", 1)
    found = near_copies.near_copies(spark.createDataFrame([(None, prose(1, 90)), (None, near), (None, prose(2))], "doc_id bigint, text string"))
    assert sorted(row.n_links for row in found.collect()) == [0, 1, 1]


def test_pipeline_on_odd_tables(spark):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    odd = docs.unionByName(docs.limit(5)).unionByName(spark.createDataFrame([(None, None, None, None, None)], docs.schema)).withColumns({"_score": F.lit(1), "_draws": F.lit(2)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        odd = stage(spark, odd, folder)
        assert odd.columns == [*docs.columns, "_score", "_draws"]
        assert odd.select("_score", "_draws").distinct().collect() == [(1, 2)]
    assert corpus_pipeline.run(spark, folder).count() > 0
