"""Learned operators by held-out accuracy, vector search by recall."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberscope.llm import language_id, page_text, quality_model, vector_search
from emberscope.llm.page_layouts import labelled_pages
from emberscope.llm.tables import read_table, write_and_reread


def test_held_out_documents_get_their_language(spark, sf001):
    found = language_id.document_languages(spark, sf001).filter("held_out")
    known = found.join(read_table(spark, sf001, "documents"), "doc_id").filter("lang is not null and lang_pred != 'und'")
    assert known.filter("lang = lang_pred").count() >= 0.95 * known.count() > 0


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "123 !?", "x"), (4, "der die das", "x")],
                                 "doc_id bigint, text string, lang_pred string")
    samples = {"de": "der die das und ist ein der die das", "en": "the a and is of one the"}
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_language(docs, samples).collect()}
    assert [found[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert found[4][0] == "de"


def test_languages_of_short_and_of_long_texts_are_learned(spark):
    draw = random.Random(5)
    words = {"de": "der die das und ist nicht ein auch".split(), "en": "the of and that with this from have".split(),
             "fr": "le les des est une dans pour avec".split()}
    prose = lambda lang, n: " ".join(draw.choice(words[lang]) for _ in range(n))
    rows = [(i, prose(lang, n), lang) for i, (lang, n) in enumerate([("de", 8), ("en", 6000), ("fr", 200)] * 40)]
    rows += [(500, "ok", "xx"), (501, "123", "yy")]
    samples = language_id.labelled_samples(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert set(samples) == {"de", "en", "fr", "xx"}
    assert max(map(len, samples.values())) <= language_id.SAMPLE_CHARS
    parser = language_id.CrossParser(samples)
    assert parser.classify([prose(lang, 30) for lang in ("de", "en", "fr")])[0] == ["de", "en", "fr"]


def test_quality_of_held_out_documents(spark, sf001):
    found = quality_model.document_quality(spark, sf001).filter("held_out")
    rows = found.join(read_table(spark, sf001, "labels"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95


def test_quality_without_labels_or_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id bigint, text string")
    assert [r.score for r in quality_model.score_quality(docs, None).collect()] == [0.5] * 3
    model = quality_model.train(["good words here", "$$$ %%% ###"] * 20, [1, 0] * 20, steps=50)
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, model).collect())


@pytest.fixture(scope="module")
def field():
    return page_text.train(labelled_pages())


def test_labels_of_unseen_layouts(field):
    pages = labelled_pages(200, seed=99)
    truth = ["\n".join(b[0] for b in page_text.leaf_blocks(p) if b[3] == "main") for p in pages]
    assert np.mean([field.main_text(p) == t for p, t in zip(pages, truth)]) >= 0.9


def test_copyright_is_seen_late_in_a_block():
    assert "copyright" in page_text.text_features("legal " * 100 + "copyright", 0.0)


def test_article_text_of_a_page(spark, field):
    # A page made up for the test, with unclosed tags and text that looks like tags.
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
        <nav><ul><li><a href=/a>Menu</a><li><a href=/b>More</a></ul></nav><div class="ad">Buy now.</div>
        <article><h1>Title &amp; more</h1><p><b>First&nbsp;line<br>goes
        on.<p>a &lt;b&gt; c &#233;</p><!-- <p>no</p> --></article>
        <section class="comments"><p>Nice one, I liked it.</p></section><footer>&copy; site</footer>"""
    rows = spark.createDataFrame([(1, page, 0), (2, None, 0), (3, "", 0), (4, "<p", 0)], "page_id bigint, html string, text int")
    found = {r.page_id: r.text for r in page_text.extract_text(rows, field).collect()}
    assert found == {1: "Title & more\nFirst line goes on.\na <b> c é", 2: "", 3: "", 4: ""}


def test_nearest_vectors_are_found(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    points[300:700] = points[300] + draw.normal(size=(400, 16)) * 1e-3  # a crowd of near copies
    points[800:900] = points[800]  # and one of exact copies
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("clash"))
    index = vector_search.build_index(vectors, shard_vectors=500)
    found = vector_search.search_index(index, vectors.filter("vec_id % 20 = 0"), k=10, queries_together=30).toPandas()
    assert len(found) == 75 * 10
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        scores = points @ points[query]
        assert np.allclose(part.score, scores[part.vec_id]) and (part.score.diff().dropna() <= 0).all()
        assert query not in set(part.vec_id)
        exact = [i for i in np.lexsort((np.arange(1500), -scores.round(12))) if i != query][:10]
        hits += len(set(exact) & set(part.vec_id))
    assert hits >= 0.9 * len(found)


def test_queries_visit_only_clusters_near_them(spark):
    draw = np.random.default_rng(6)
    groups = draw.normal(size=(40, 16))
    which = np.where(np.arange(4000) % 3 == 0, 0, np.arange(4000) % 40)  # one group holds a third of all
    points = groups[which] + draw.normal(size=(4000, 16)) * 0.1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    index = write_and_reread(vector_search.build_index(vectors, shard_vectors=200), "test-index")
    assert index.count() == 4000 and index.groupBy("shard").count().agg(F.max("count")).first()[0] <= 400
    queries = vectors.filter("vec_id % 20 = 0")
    clusters = vector_search.read_clusters(index)
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    assert vector_search.clusters_to_visit(index, asked, clusters, 10) <= len(clusters.numbers) / 2
    found = vector_search.search_index(index, queries, k=10).toPandas()
    assert len(found) == 200 * 10
    exact = {q: [i for i in np.argsort(-(points @ points[q])) if i != q][:10] for q in range(0, 4000, 20)}
    assert sum(i in exact[q] for q, i in zip(found.query_id, found.vec_id)) >= 0.9 * len(found)


def test_search_with_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (20, [2.0, 0.0]), (21, [2.0, 0.0])], "vec_id bigint, embedding array<float>")
    search = lambda v: [tuple(r) for r in vector_search.search_index(vector_search.build_index(v), v).orderBy("query_id", "rank").collect()]
    assert search(vectors)[:2] == [(0, 1, 20, 2.0), (0, 2, 21, 2.0)]
    assert len(search(vectors)) == 6
    assert search(vectors.limit(0)) == []
    empty = vector_search.build_index(vectors.limit(0))
    assert vector_search.search_index(empty, vectors).count() == 0


def test_search_refuses_more_results_than_copies_kept(spark):
    vectors = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(8)], "vec_id bigint, embedding array<double>")
    index = vector_search.build_index(vectors, copies=4)
    with pytest.raises(ValueError):
        vector_search.search_index(index, vectors, k=4)
    assert vector_search.search_index(index, vectors, k=3).count() == 24


def plain_phrases(text, sample):
    """The greedy parse, phrase by phrase; a character that the sample lacks is a phrase of its own."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample and text[at:end] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrase_counts_equal_a_plain_parse():
    draw = random.Random(8)
    make = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    samples = {"a": make("abc ", 300).strip(), "b": make("bcdö ", 300).strip(), "z": "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))}
    parser = language_id.CrossParser({k: " ".join(v.split()) for k, v in samples.items()})
    texts = ["aöbö", "a", "ö", "", "xyz", *(" ".join(make("abcdöx ", draw.randrange(1, 60)).split()) for _ in range(200))]
    counts, _ = parser.phrases(texts)
    expected = [[plain_phrases(t, " ".join(samples[k].split())) for k in sorted(samples)] for t in texts]
    assert counts.tolist() == expected


def test_large_scripts_take_little_memory():
    draw = random.Random(9)
    samples = {str(i): "".join(chr(0x4E00 + 3000 * i + draw.randrange(3000)) for _ in range(40_000)) for i in range(4)}
    parser = language_id.CrossParser(samples)
    assert sum(part.nbytes for automaton in parser.automata for part in automaton) < 100_000_000
    assert parser.classify([samples["2"][500:600]])[0] == ["2"]


def test_wording_alone_tells_good_from_bad():
    # Made-up texts of equal form; only the choice of words differs.
    draw = random.Random(6)
    shared = [f"{a}{b}" for a in ("the", "and", "with", "some", "more") for b in ("re", "se", "ly", "ing")]
    topics = (["casino", "lottery", "jackpot", "bonus", "betting"], ["garden", "teacher", "library", "harbour", "orchard"])

    def text(label):
        return " ".join(draw.choice(topics[label]) if draw.random() < 0.15 else draw.choice(shared) for _ in range(60))

    labels = [i % 2 for i in range(600)]
    texts = [text(label) for label in labels]
    scores = quality_model.train(texts[:400], labels[:400]).score(texts[400:])
    assert np.mean((scores > 0.5) == np.array(labels[400:], dtype=bool)) > 0.95


def test_long_labelled_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 9000, 1) for i in range(6)] + [(9, None, 1)], "doc_id long, text string, id int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    found = quality_model.labelled_texts(docs, labels, most_chars=500)
    assert [(len(text), label) for text, label in found] == [(500, i % 2) for i in range(6)]


def test_hidden_text_is_never_a_block():
    hidden = ["<template><div>later</div></template>", "<noscript><p>Please enable JavaScript</p></noscript>",
              "<button><div>Subscribe</div></button>", "<select><option>One</select>", "<script>var p = '<p>code</p>'</script>"]
    page = "<article><p>First part.</p>" + "<p>Next part.</p>".join(hidden) + "<p>Last part.</p></article>"
    assert [b[0] for b in page_text.leaf_blocks(page)] == ["First part."] + ["Next part."] * 4 + ["Last part."]
    # An element that is never closed ends with its container.
    assert [b[0] for b in page_text.leaf_blocks("<nav><button>Menu<ul><li>Home</ul></nav><p>Text.</p>")] == ["Text."]
    assert page_text.leaf_blocks("<div>" * 30_000 + "</section>" * 30_000 + "end")[0][0] == "end"
