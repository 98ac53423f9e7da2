"""Benchmark phrases in documents against a plain search in Python."""

import random
import re

from emberscope.llm.benchmark_overlap import benchmark_overlap, document_benchmark_overlap, phrases_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_overlap(docs, items, size=10):
    phrases = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1)) if words else ():
            phrases.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    lengths, found = {len(p) for p in phrases}, []
    for doc, text in docs:
        words, hit, met = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in phrases:
                    hit.update(range(i, i + n))
                    met |= phrases[tuple(words[i:i + n])]
        found.append((doc, len(words), len(hit), tuple(sorted(met)), bool(hit)))
    return sorted(found, key=str)


def made_up_rows():
    draw = random.Random(5)
    word = lambda: draw.choice(["the", "of", "a", f"w{draw.randrange(40)}", f"Ünit{draw.randrange(400)}"])
    items = [(i, " ".join(word() for _ in range(draw.choice([3, 9, 10, 11, 30])))) for i in range(30)]
    items += [(30, None), (31, "..."), (32, "Rare-word"), (33, "rare word"), (34, "the the the"), items[0]]
    docs = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(draw.randrange(40)))]
        for _ in range(draw.choice([0, 0, 1, 3])):
            passage = (draw.choice(items)[1] or "").split(" ")
            parts += [", ".join(passage[draw.choice([0, 0, 5]):]).upper(), word()]
        docs.append((i, "\n".join(parts)))
    docs += [(200, None), (201, ""), (202, "?!"), (203, "rare"), (204, "so rare, word"), (205, "the " * 500), docs[1],
             (None, "a rare word")]
    return docs, items


def test_overlap_equals_a_plain_search(spark):
    docs, items = made_up_rows()
    rows = spark.createDataFrame([(i, t, 1, 1) for i, t in docs], "doc_id bigint, text string, term int, document int")
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, phrase int")
    found = benchmark_overlap(rows, bench).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found), key=str)
    assert got == plain_overlap(docs, items)
    assert benchmark_overlap(rows, bench.limit(0)).filter("contaminated").count() == 0
    assert benchmark_overlap(rows.limit(0), bench).count() == 0


def test_words_of_a_phrase_in_another_order_are_near(spark):
    phrase = "blue herons rest beside the old stone mill every winter"
    docs = spark.createDataFrame([(1, phrase), (2, "every winter blue herons rest beside the old mill of stone"),
                                  (3, "the old mill")], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_hit, r.n_near > 0) for r in benchmark_overlap(
        docs, spark.createDataFrame([("a", phrase)], "item_id string, text string")).collect()}
    assert found == {1: (10, False), 2: (0, True), 3: (0, False)}


def test_all_documents_equal_a_plain_search(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    found = document_benchmark_overlap(spark, odd).collect()
    expected = plain_overlap(docs, items)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found), key=str) == sorted(
        ((d, n, h, len(i), c) for d, n, h, i, c in expected), key=str)
    assert phrases_of(spark.read.parquet(f"{odd}/benchmark.parquet")).count() > 0
