"""Language identification by cross-parsing against suffix automata.

Labelled text of each language is indexed in a suffix automaton. A document
is then parsed greedily into phrases, each the longest run of characters that
also occurs in that language's text. Text of the same language parses into few
long phrases, other text into many short ones. The number of phrases times the
bits that point into the labelled text is the length of a description of the
document; the language with the shortest description wins.

All documents of a batch are parsed in lockstep: each step moves all texts on
by one character. The transitions of an automaton share one array, in which
the rows of its states are laid over each other where they have gaps, so that
a script with thousands of letters takes no more room than one with thirty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.llm.tables import held_out, read_table, text_slices

UNKNOWN = "und"
SPACE, OTHER_LETTER = 0, 1
LANE = 1024  # characters that one lane of the lockstep parse reads
SAMPLE_CHARS = 40_000  # characters indexed per language, at most
PIECE_CHARS = 2_000  # characters that one labelled text adds to them, at most


@cache
def _letters() -> np.ndarray:
    """Per code point: the lower-case code point if it is a letter, else 0."""
    out = np.zeros(0x110000, dtype=np.int32)
    for i in range(0x110000):
        ch = chr(i)
        if ch.isalpha():
            low = ch.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _squeeze(codes: np.ndarray) -> np.ndarray:
    """Collapse each run of non-letters into one space."""
    space = codes == SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    return codes[keep]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of every state, by character, of the automaton of all substrings; state 0 is the root."""
    nexts, link, length = [{}], [-1], [0]
    last = 0
    for c in codes:
        cur = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in nexts[p]:
            nexts[p][c] = cur
            p = link[p]
        if p != -1:
            q = nexts[p][c]
            if length[p] + 1 == length[q]:
                link[cur] = q
            else:
                clone = len(nexts)
                nexts.append(dict(nexts[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and nexts[p].get(c) == q:
                    nexts[p][c] = clone
                    p = link[p]
                link[q] = link[cur] = clone
        last = cur
    return nexts


def packed_rows(rows: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows laid over each other: ``(offsets, owner, target)``.

    Entry ``c`` of row ``r`` is ``target[offsets[r] + c]`` if ``owner`` there is ``r``; otherwise the row lacks it.
    """
    size = sum(map(len, rows)) + 4 * width
    used, offsets, last = bytearray(size), np.zeros(len(rows), dtype=np.int64), 0
    owner, target = np.full(size, -1, dtype=np.int32), np.zeros(size, dtype=np.int32)
    at = width  # a row's offset is up to its first entry less than the place of that entry
    for r in sorted(range(len(rows)), key=lambda r: -len(rows[r])):
        entries = sorted(rows[r])
        if not entries:
            break
        if len(entries) == 1 < last:
            at = width  # rows of one entry fill the gaps that the others left
        last = len(entries)
        at = used.find(0, at)
        while any(used[at - entries[0] + c] for c in entries):
            at = used.find(0, at + 1)
        if at + 2 * width > len(used):
            used.extend(bytes(size))
            owner, target = np.append(owner, np.full(size, -1, np.int32)), np.append(target, np.zeros(size, np.int32))
        offsets[r] = at - entries[0]
        for c in entries:
            used[offsets[r] + c] = 1
            owner[offsets[r] + c], target[offsets[r] + c] = r, rows[r][c]
    return offsets, owner, target


class CrossParser:
    """Suffix automata of several languages, ready to parse batches of texts."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        points = {lang: _letters()[_code_points(samples[lang])] for lang in self.languages}
        seen = sorted(set().union(*(np.unique(p).tolist() for p in points.values())) - {0}) if points else []
        self.code_of = np.full(0x110000, OTHER_LETTER, dtype=np.uint16)
        self.code_of[0] = SPACE
        self.code_of[seen] = np.arange(2, 2 + len(seen))
        self.alphabet = 2 + len(seen)
        self.automata, self.pointer_bits = [], []
        for lang in self.languages:
            codes = _squeeze(self.code_of[points[lang]])
            rows = suffix_automaton(codes.tolist())
            # Where a phrase can't go on, the character starts the next one; 0 if the language lacks it.
            restart = np.zeros(self.alphabet, dtype=np.int32)
            restart[list(rows[0])] = list(rows[0].values())
            self.automata.append((*packed_rows(rows, self.alphabet), restart))
            # A phrase may be a single character, so it costs no less than naming one. Otherwise
            # a language with a handful of labelled characters would describe any text cheaply.
            self.pointer_bits.append(math.log2(max(len(codes), self.alphabet)))

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the phrase count for each language, and whether it holds a letter."""
        docs = []
        for text in texts:
            codes = self.code_of[_letters()[_code_points(text)]]
            docs.append(_squeeze(codes))
        has_letter = np.array([bool((d != SPACE).any()) for d in docs], dtype=bool)
        lanes, owner_of = [], []
        for i, codes in enumerate(docs):
            for at in range(0, len(codes), LANE):
                lanes.append(codes[at:at + LANE])
                owner_of.append(i)
        counts = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        if not lanes or not self.languages:
            return counts, has_letter
        lengths = np.array([len(x) for x in lanes])
        order = np.argsort(-lengths, kind="stable")
        grid = np.zeros((LANE, len(lanes)), dtype=np.int32)
        for column, lane in enumerate(order):
            grid[:lengths[lane], column] = lanes[lane]
        active = np.searchsorted(-lengths[order], -np.arange(LANE), side="left")
        for column, (offsets, owner, target, restart) in enumerate(self.automata):
            state, ended = np.zeros(len(lanes), dtype=np.int32), np.zeros(len(lanes), dtype=np.int64)
            for step in range(lengths.max()):
                n = active[step]
                codes, now = grid[step, :n], state[:n]
                place = offsets[now] + codes
                goes_on = owner[place] == now
                moved = np.where(goes_on, target[place], restart[codes])
                # The open phrase ends; a character that the language lacks is a phrase of its own.
                ended[:n] += ~goes_on & (now != 0)
                ended[:n] += moved == 0
                state[:n] = moved
            ended += state != 0  # the phrase still open at the end
            counts[:, column] = np.bincount(np.array(owner_of)[order], ended, len(texts))
        return counts, has_letter

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the probability that its description lengths give it."""
        counts, has_letter = self.phrases(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = counts * np.array(self.pointer_bits)
        best = bits.argmin(axis=1)
        gap = np.minimum(bits - bits[np.arange(len(texts)), best][:, None], 60)
        score = np.where(has_letter, 1 / np.exp2(-gap).sum(axis=1), 0.0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], score


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def labelled_samples(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                     max_chars: int = SAMPLE_CHARS, piece_chars: int = PIECE_CHARS) -> dict[str, str]:
    """A bounded sample of labelled text per language: at most ``max_chars`` characters.

    Every labelled text with a letter may be drawn, however short or long; it
    adds up to ``piece_chars`` characters from its first letter on. The
    documents are chosen by a hash of their key, so the choice doesn't
    depend on how the table is laid out. Only languages, sizes and the
    sample itself reach the driver.
    """
    piece = F.regexp_extract(text, rf"\p{{L}}[\s\S]{{0,{piece_chars - 1}}}", 0)
    draw = F.pmod(F.xxhash64(F.lit("language sample"), key), F.lit(1_000_000)) / 1_000_000
    labelled = docs.filter(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), piece.alias("text"), draw.alias("at")).filter("text != ''")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.sum(F.length("text"))).collect()}
    if not sizes:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for l, n in sizes.items() for x in (l, 2.0 * max_chars / n)]),
                         F.col("lang"))
    rows = labelled.filter(F.col("at") < share).distinct().collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["at"], r["text"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {l: "\n".join(texts)[:max_chars] for l, texts in samples.items()}


@cache
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def identify_language(docs: DataFrame, samples: dict[str, str], text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns ``keep`` (default: all) of ``docs``.

    Null texts and texts without a letter get ``und`` and score 0. Equal
    descriptions go to the first language in alphabetical order. Repeated
    rows stay; columns of ``docs`` named like the results are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    carried = [docs[c].alias(f"c{i}") for i, c in enumerate(kept)]
    rows = docs.select(*carried, docs[text].alias("parsed_text"))
    frozen = tuple(sorted(samples.items()))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(frozen)
        for batch in batches:
            for start, texts in text_slices(batch, "parsed_text"):
                langs, scores = parser.classify(texts)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    names=[*part.schema.names[:-1], "lang_pred", "score"])

    schema = rows.drop("parsed_text").schema.add("lang_pred", "string").add("score", "double")
    out = rows.mapInArrow(parse, schema)
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    samples = labelled_samples(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_language(docs, samples, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
