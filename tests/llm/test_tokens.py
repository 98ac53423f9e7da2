"""Encoding, packing and token totals against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberscope.llm import packing, sentence_pieces, token_totals
from emberscope.llm.byte_bpe import encoder, tokenizer_file

DRAW = random.Random(1)
ODD = [None, "", " ", "  a  b ", "a" * 500, "\n\n x\n", "a\tb\r\nc", "▁x ▁", "日本語 \U0001f389", "\x00a",
       "　 \xa0", "<|endoftext|> a", "it's 12345 I'LL", "x " * 6000]
ODD += ["".join(DRAW.choice("abe \n▁thinr ") for _ in range(DRAW.randint(1, 300))) for _ in range(60)]


def documents(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id bigint, text string, ids string")


def test_pieces_equal_those_of_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentence_pieces.encode_texts(documents(spark), path)
    found = {r.doc_id: r for r in sentence_pieces.decode_ids(encoded, path).collect()}
    for i, text in enumerate(ODD):
        assert found[i].ids == library.encode(text or ""), text
        assert found[i].text == library.decode(found[i].ids), text


@pytest.mark.parametrize("repeat", [1, 30])
def test_packing_places_every_id_once(spark, repeat):
    docs = documents(spark).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(repeat))))
    pieces = packing.pack_documents(docs, tokenizer_file(), window=256).toPandas()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in ODD]
    assert pieces.length.sum() == repeat * sum(map(len, expected))
    for doc_id, start, ids in pieces[["doc_id", "start", "ids"]].itertuples(index=False):
        ids = np.frombuffer(ids, dtype="<u4").tolist()
        assert ids == expected[doc_id][start:start + len(ids)]
    fill = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((g.offset == g.length.cumsum() - g.length).all() for _, g in fill)
    sizes = fill.length.sum()
    assert sizes.max() <= 256 and (sizes < 256).sum() <= 1


def test_packing_of_an_empty_table(spark):
    assert packing.pack_documents(documents(spark).limit(0), tokenizer_file()).collect() == []


def test_totals_follow_changes_and_repeated_commits_do_not_count(spark, tmp_path):
    ledger = os.path.join(tmp_path, "ledger")
    schema = "source string, lang string, tokenizer_version string, old_tokens bigint, new_tokens bigint"
    commit = lambda rows, batch: token_totals.commit_batch(spark.createDataFrame(rows, schema), ledger, batch)
    totals = lambda: {tuple(r) for r in token_totals.token_totals(spark, ledger).collect()}
    commit([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 0), (None, None, "v1", None, 5)], "first")
    assert totals() == {("a", "en", "v1", 2, 10), (None, None, "v1", 1, 5)}
    for _ in range(2):
        commit([("a", "en", "v1", 10, 7), (None, None, "v1", 5, None), ("a", "en", "v2", None, 3)], "second")
        commit([], "nothing")
    assert totals() == {("a", "en", "v1", 2, 7), ("a", "en", "v2", 1, 3)}


def test_half_written_attempts_do_not_count(spark):
    row = lambda batch, attempt, of, source: (batch, attempt, of, source, "en", "v1", 1, 10)
    rows = [row("b", "1", 2, "x"), row("b", "2", 2, "x"), row("b", "2", 2, "y"), row("b", "3", 2, "x"), row("b", "3", 2, "y")]
    found = token_totals.read_totals(spark.createDataFrame(rows, token_totals.LEDGER_SCHEMA)).collect()
    assert {(r.source, r.tokens) for r in found} == {("x", 10), ("y", 10)}


def test_token_counts_equal_those_of_the_library(spark):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for r in token_totals.count_tokens(documents(spark), tokenizer_file()).collect():
        assert r.n_tokens == len(library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids)


def test_very_long_white_space():
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encode = encoder(tokenizer_file()).ids
    for space in (" ", "\n", "\t", " \n", "　", "\x1c"):
        for text in (f"one{space * 12_000}two", f"{space * 12_000}", f"a{space * 12_000}\nb {space * 15_000}<|endoftext|>c"):
            assert encode(text) == library.encode(text, add_special_tokens=False).ids
    assert encode("a" + " \t\n" * 700_000 + "b")


def test_repeated_commits_change_nothing(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    changes = lambda *new: spark.createDataFrame(
        [("s", None, "v", None, n) for n in new], "source string, lang string, tokenizer_version string, old_tokens int, new_tokens int")
    totals = lambda: [tuple(r) for r in token_totals.token_totals(spark, ledger).collect()]
    token_totals.commit_batch(changes(), ledger, "empty")
    assert totals() == []
    for again in range(3):
        token_totals.commit_batch(changes(5, 7) if not again else changes(100), ledger, "first")
        token_totals.commit_batch(changes(1000), ledger, "empty")
        assert totals() == [("s", None, "v", 2, 12)]
