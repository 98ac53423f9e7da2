"""SentencePiece BPE encoding and decoding with numpy.

Texts are cut where no piece of the vocabulary can reach across, into short
runs called words here. All distinct words of a batch lie one after another in
one flat array of symbols. In every round each word finds the best pair among
its neighbouring symbols, and all words merge at once; words without a pair
that forms a piece leave the array. Results equal those of the sentencepiece
library, which keeps one queue per text instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberscope.llm.byte_bpe import tokenizer_file
from emberscope.llm.tables import read_table, text_slices

SPACE = "\u2581"  # stands for a space inside pieces
NO_PAIR = np.iinfo(np.int32).max
CHAR = 1 << 21  # exceeds every symbol: pieces first, then code points without a piece
WORDS_KEPT = 200_000  # distinct words whose ids a task remembers before it starts anew
TOGETHER = 1_000_000  # characters of text that are encoded at once; a longer text comes alone


class _Words(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0)
    return flat[at + np.repeat(starts - (ends - lengths), lengths)]


class PieceModel:
    """Vocabulary and merge table of one BPE model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.size = len(pieces)
        self.byte_ids = np.array([i for i in range(self.size) if model.is_byte(i)], dtype=np.int32)
        special = {i for i in range(self.size) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        ids = {p: i for i, p in enumerate(pieces) if i not in special}
        scores = np.array([model.get_score(i) for i in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        pairs = sorted((ids[p[:cut]] * CHAR + ids[p[cut:]], i) for p, i in ids.items()
                       for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids)
        self.pair_keys = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max], dtype=np.int64)
        self.pair_piece = np.array([i for _, i in pairs] + [0], dtype=np.int32)
        self.pair_rank = np.append(rank[self.pair_piece[:-1]], NO_PAIR).astype(np.int32)
        # A word may merge all copies of its best pair in one round only if the
        # new piece can't take part in a pair that is as good or better.
        best_with = np.full(self.size, NO_PAIR, dtype=np.int64)
        for part in (self.pair_keys[:-1] // CHAR, self.pair_keys[:-1] % CHAR):
            np.minimum.at(best_with, part, self.pair_rank[:-1])
        self.all_at_once = best_with > rank

        self.char_ids = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        inside = "" if any("\n" in p for p in ids) else "\n"
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces that go on after a space aren't supported")
        self.char_ids[ord(" ")] = self.char_ids[ord(SPACE)]  # texts keep their spaces, as these take less memory
        self.words = re.compile(f" *[^ {inside}]+| +" + "|\n" * bool(inside))

        spelled = [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i)
                   else " \u2047 ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode()
                   for i, p in enumerate(pieces)]
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled_length = np.array([len(s) for s in spelled])
        self.spelled_start = np.cumsum(self.spelled_length) - self.spelled_length
        self._forget()

    def _forget(self) -> None:
        self.known = _Words()
        self.known_ids = np.zeros(0, dtype=np.int32)
        self.known_length = self.known_start = np.zeros(0, dtype=np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the merge table; the last row where it forms no piece."""
        keys = left.astype(np.int64) * CHAR + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, at, len(self.pair_keys) - 1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the words and the number of ids of each."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = self.char_ids[points]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pair = np.full(len(symbols), len(self.pair_keys) - 1)
        if len(symbols) > 1:
            inner = np.flatnonzero(word[:-1] == word[1:])
            pair[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            rank = self.pair_rank[pair]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            finished = best == NO_PAIR
            if finished.any():
                done.append((word[finished], symbols[finished]))
                going = ~finished
                symbols, word, pair, rank, best = (x[going] for x in (symbols, word, pair, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            first = np.diff(word[at], prepend=-1) != 0
            # Of overlapping copies every second one merges, from the left.
            run_start = np.flatnonzero(first | (np.diff(at, prepend=-2) != 1))
            in_run = np.arange(len(at)) - np.repeat(run_start, np.diff(np.append(run_start, len(at))))
            piece = self.pair_piece[pair[at]]
            same = piece == np.repeat(piece[first], np.diff(np.append(np.flatnonzero(first), len(at))))
            at = at[first | (self.all_at_once[piece] & same & (in_run % 2 == 0))]
            symbols[at] = self.pair_piece[pair[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # one symbol fewer for every merge further left
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            touched = np.zeros(len(symbols) + 1, dtype=bool)
            touched[at] = touched[at - 1] = True
            changed = np.flatnonzero(touched[:-1])
            pair[changed] = len(self.pair_keys) - 1
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            pair[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        return self._spell_bytes(symbols[order], word[order], len(words))

    def _spell_bytes(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if len(odd):
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in symbols[odd] - self.size]
            lengths = np.ones(len(symbols), dtype=np.int64)
            lengths[odd] = [len(b) for b in spelled]
            symbols, word = np.repeat(symbols, lengths), np.repeat(word, lengths)
            symbols[symbols >= self.size] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return symbols, np.bincount(word, minlength=n)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the texts and the number of ids of each."""
        if len(self.known) > WORDS_KEPT:
            self._forget()
        before = len(self.known)
        number = self.known.__getitem__
        words = [np.fromiter(map(number, self.words.findall(" " + t.replace(SPACE, " "))), dtype=np.int64)
                 if t else np.zeros(0, dtype=np.int64) for t in texts]
        fresh = list(self.known)[before:]
        if fresh:
            ids, lengths = self.merge(fresh)
            self.known_ids = np.concatenate([self.known_ids, ids])
            self.known_length = np.concatenate([self.known_length, lengths])
            self.known_start = np.cumsum(self.known_length) - self.known_length
        flat = np.concatenate(words)
        ends = np.cumsum([0] + [len(w) for w in words])
        lengths = self.known_length[flat]
        total = np.concatenate([[0], np.cumsum(lengths)])[ends]
        return _gather(self.known_ids, self.known_start[flat], lengths), np.diff(total)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of flat ids; ``counts`` says how many belong to each. Bytes that are no text become U+FFFD."""
        lengths = self.spelled_length[ids]
        spelled = _gather(self.spelled, self.spelled_start[ids], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(np.concatenate([[0], counts]))]
        texts = [spelled[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return [t[1:] if t.startswith(" ") else t for t in texts]


@cache
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text",
                 decoded: str | None = None) -> DataFrame:
    """``(key, ids)`` per row: the piece ids of the whole text, without begin or end ids.

    A null or empty text has no ids. Repeated rows stay. ``decoded`` names a
    further column for the text that the ids spell.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text", TOGETHER):
                ids, counts = piece_model(model).encode(texts)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                columns = {"key": batch.column(0).slice(start, len(texts)),
                           "ids": pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))}
                if decoded:
                    columns[decoded] = pa.array(piece_model(model).decode(ids, counts), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key").schema.add("ids", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(encode, schema.add(decoded, "string") if decoded else schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text that its ids spell. Null ids give an empty text."""
    kept = [c for c in encoded.columns if c != text]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(kept.index(ids))
            counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = piece_model(model).decode(column.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*kept, text])

    rows = encoded.select(*kept)
    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField(text, T.StringType())]))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = encode_texts(read_table(spark, data_dir, "documents"), model, decoded="text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
