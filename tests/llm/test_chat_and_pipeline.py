"""Chat formatting by exact round trips; the pipeline by what its stages keep."""

import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from emberscope.llm.chat_format import Template, format_conversations, read_back

TURNS = "conv_id bigint, turn bigint, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_as_they_were(spark):
    # Turns made up for the test; many hold the marks of the template or parts of them.
    draw = random.Random(2)
    parts = ["### ", "</turn>", "</turn>\n", "\\", ": ", "#", "user", "\\.", "<", "\n", "é", "word "]
    rows = [(c, t, draw.choice(["user", "assistant", "system", "### x: ", None]),
             draw.choice([None, "", "".join(draw.choice(parts) for _ in range(draw.randrange(12)))]))
            for c in range(60) for t in range(draw.randint(1, 8))]
    found = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    assert len(found) == 60
    for c, r in found.items():
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learned), digest(learned))


def test_marks_do_not_survive_in_texts():
    template = Template()
    for text in ("### ", "</turn>", "#### </turn>\n", "\\### x"):
        assert "### " not in template.body(text) and "</turn>" not in template.body(text)
        assert template.plain(template.body(text)) == text


def test_order_of_roles(spark):
    order = {1: "sua", 2: "ua", 3: "uau", 4: "au", 5: "uua", 6: "us"}
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(c, t, names[r], "x") for c, roles in order.items() for t, r in enumerate(roles)]
    segments = format_conversations(spark.createDataFrame(rows, TURNS))
    assert {r.conv_id for r in read_back(segments).filter("valid").collect()} == {1, 2}
    wrong = segments.filter(~F.col("allowed")).select("conv_id", "turn_no").distinct().collect()
    assert {tuple(r) for r in wrong} == {(4, 0), (5, 1), (6, 1)}
    assert format_conversations(spark.createDataFrame([], TURNS)).collect() == []


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    draw = random.Random(6)
    prose = " ".join(draw.choice(["the", "of", "and", "that", "thing", "with", "here"]) + str(i) for i in range(80))
    made = spark.createDataFrame([(10 ** 6 + i, t, "en", "s", len(t)) for i, t in enumerate(
        [prose, prose, prose + " end", "12345 " * 30, "", "short text"])], docs.schema)
    docs = docs.unionByName(made)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        kept = corpus_pipeline.write_and_reread(kept, "stage")
        assert 0 < kept.count() < docs.count(), name
        docs = kept
    assert [r.doc_id for r in docs.filter(F.col("doc_id") >= 10 ** 6).collect()] == [10 ** 6]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_documents_without_any_label_stay(spark):
    rows = [(1, "some text", None, "s", 9), (2, "123 !?", None, "s", 6), (3, None, None, "s", 0), (4, "\u00e9", None, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[3]]
