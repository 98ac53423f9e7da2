"""Packing tokenised documents into training windows by non-negative least squares.

Whole windows are cut off the front of long documents. What remains of each
document is shorter than a window. The histogram of these lengths is bounded
by the window, so the driver can plan on it: it lists shallow combinations of
lengths that fill a window exactly, solves for how often to use each
combination so that together they use up the histogram, and rounds the answer
down to what the histogram holds. Remainders outside the plan are laid end to
end and cut where a window is full.

Ranks and running totals come from windows over hashed buckets plus one total
per bucket, so no length and no document count gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberscope.llm.byte_bpe import encoder, tokenizer_file
from emberscope.llm.tables import read_table, text_slices, write_and_reread

WINDOW = 2048
END_OF_TEXT = 1
FREQUENT = 32  # lengths that combinations of three are built around
STEPS = 300  # iterations of the least-squares solver


def fill_combinations(histogram: np.ndarray, window: int, frequent: int = FREQUENT) -> np.ndarray:
    """Combinations of at most three present lengths whose sum is ``window``, as rows of lengths padded with 0."""
    present = np.flatnonzero(histogram[:window])
    present = present[present > 0]
    top = present[np.argsort(-histogram[present], kind="stable")[:frequent]]
    pairs = np.stack([present, window - present, np.zeros_like(present)], axis=1)
    a, b = (x.ravel() for x in np.meshgrid(present, top, indexing="ij"))
    triples = np.stack([a, b, window - a - b], axis=1)
    rows = np.concatenate([pairs, triples[triples[:, 2] > 0]])
    rows = np.unique(-np.sort(-rows, axis=1), axis=0)
    return rows[((rows == 0) | (histogram[rows] > 0)).all(axis=1)]


def solve_counts(rows: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram, by accelerated projected gradient."""
    used = rows > 0
    target = histogram.astype(float)
    target[0] = 0
    spread = lambda x: np.bincount(rows.ravel(), np.where(used, x[:, None], 0).ravel(), minlength=len(target))
    gather = lambda r: np.where(used, r[rows], 0).sum(axis=1)
    vector = np.ones(len(rows))
    for _ in range(20):  # the largest eigenvalue bounds the step
        vector = gather(spread(vector))
        size = np.linalg.norm(vector)
        vector /= size
    counts = ahead = np.zeros(len(rows))
    momentum = 1.0
    for _ in range(steps):
        moved = np.maximum(ahead - gather(spread(ahead) - target) / (1.05 * size), 0)
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / following * (moved - counts)
        counts, momentum = moved, following
    return counts


def plan_windows(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, repeats)`` of the combinations to use, within what the histogram holds."""
    rows = fill_combinations(histogram, window)
    if not len(rows):
        return []
    counts = solve_counts(rows, histogram)
    left, plan = histogram.copy(), []
    for i in np.argsort(-counts, kind="stable"):
        if counts[i] < 0.5:
            break
        lengths, times = np.unique(rows[i][rows[i] > 0], return_counts=True)
        repeats = int(min(round(counts[i]), (left[lengths] // times).min()))
        if repeats:
            left[lengths] -= repeats * times
            plan.append((tuple(int(n) for n in rows[i] if n), repeats))
    return plan


def planned_runs(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """The plan as runs ``(length, first rank, end rank, first sequence, offset)``, sorted by length and rank."""
    taken: dict[int, int] = {}
    runs, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            first = taken.get(length, 0)
            runs.append((length, first, first + repeats, sequence, offset))
            taken[length] = first + repeats
            offset += length
        sequence += repeats
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def tokenize(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
             end_id: int = END_OF_TEXT) -> DataFrame:
    """Per document: a row number, its key, its token count and its ids (little-endian unsigned 32-bit), end id last."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(tokenizer).encode
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                ids = [encode_text(t) + end for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(ids)), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "doc_tokens", "ids"])

    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, doc_tokens bigint, ids binary").withColumn(
        "row", F.monotonically_increasing_id())


def _bucket_offsets(rows: DataFrame, value: str) -> tuple[dict[int, int], int]:
    """Running total of ``value`` before each bucket, and the grand total. One number per bucket is collected."""
    offsets, total = {}, 0
    for bucket, amount in sorted(rows.groupBy("bucket").agg(F.sum(value)).collect()):
        offsets[bucket] = total
        total += amount or 0
    return offsets, total


def _offset(offsets: dict[int, int]):
    if not offsets:
        return F.lit(0)
    return F.element_at(F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair]), F.col("bucket"))


def place_documents(sizes: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(row, whole, sequence, offset)`` per row of ``(row, doc_tokens)``.

    ``whole`` is the sequence of the document's first whole window, the next
    ones follow. The remainder starts at ``offset`` of ``sequence`` and goes
    on at the start of the next sequence where that one is full.
    """
    buckets = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sizes.select("row", F.pmod(F.xxhash64("row"), F.lit(buckets)).cast("int").alias("bucket"),
                        F.floor(F.col("doc_tokens") / window).alias("windows"), (F.col("doc_tokens") % window).alias("rest"))
    before = Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    peers = Window.partitionBy("bucket", "rest").orderBy("row")
    rows = rows.withColumn("whole", F.coalesce(F.sum("windows").over(before), F.lit(0)))
    rows = rows.withColumn("peer", F.row_number().over(peers) - 1)
    rows = write_and_reread(rows, "remainders")
    whole_before, whole_total = _bucket_offsets(rows, "windows")
    per_bucket = rows.groupBy("rest", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("rest").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    ranked = rows.join(per_bucket.select("rest", "bucket", "earlier"), ["rest", "bucket"]).select(
        "row", "bucket", "rest", (F.col("whole") + _offset(whole_before)).alias("whole"),
        (F.col("earlier") + F.col("peer")).alias("rank"))

    histogram = np.zeros(window, dtype=np.int64)
    for rest, n in rows.groupBy("rest").count().collect():  # at most one row per length below the window
        histogram[rest] = n
    plan = plan_windows(histogram, window)
    runs = planned_runs(plan)
    planned_total = sum(repeats for _, repeats in plan)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One sorted key for length and rank; ranks stay far below 2 ** 48.
        starts = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            rest, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 4))
            run = np.searchsorted(starts, (rest << 48) + rank, side="right") - 1
            found = np.zeros(len(rest), dtype=bool)
            sequence = offset = np.zeros(len(rest), dtype=np.int64)
            if len(runs):
                at = runs[np.maximum(run, 0)]
                found = (run >= 0) & (at[:, 0] == rest) & (rank < at[:, 2])
                sequence, offset = at[:, 3] + rank - at[:, 1], at[:, 4]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(sequence, mask=~found), pa.array(offset, mask=~found)],
                names=["row", "bucket", "rest", "whole", "sequence", "offset"])

    placed = write_and_reread(ranked.mapInArrow(
        assign, "row bigint, bucket int, rest bigint, whole bigint, sequence bigint, offset bigint"), "placed")
    planned = placed.filter(F.col("sequence").isNotNull()).select(
        "row", "whole", (F.col("sequence") + whole_total).alias("sequence"), "offset")
    others = placed.filter(F.col("sequence").isNull())
    laid_before, _ = _bucket_offsets(others, "rest")
    position = _offset(laid_before) + F.coalesce(F.sum("rest").over(before), F.lit(0))
    others = others.withColumn("position", position).select(
        "row", "whole", (F.floor(F.col("position") / window) + whole_total + planned_total).alias("sequence"),
        (F.col("position") % window).alias("offset"))
    return planned.union(others)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per piece: its place in its document and in its sequence, and its token ids.

    A null text is empty and holds just the end id. Repeated rows are packed
    each for itself. Only the last sequence may be shorter than ``window``.
    """
    tokens = write_and_reread(tokenize(docs, tokenizer, key, text), "tokens")
    placed = place_documents(tokens.select("row", "doc_tokens"), window)
    rows = tokens.join(placed, "row").select("doc_id", "doc_tokens", "whole", "sequence", "offset", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64()] * len(names)
        for batch in batches:
            out, ids_of = [], []
            places = zip(*(batch.column(i).to_pylist() for i in range(5)))
            for (doc_id, total, whole, sequence, offset), ids in zip(places, batch.column(5)):
                ids = memoryview(ids.as_buffer())
                spans = [(at, window, whole + i, 0) for i, at in enumerate(range(0, total - window + 1, window))]
                start = len(spans) * window
                first = min(total - start, window - offset)
                spans += [(start, first, sequence, offset), (start + first, total - start - first, sequence + 1, 0)]
                for start, length, into, at in spans:
                    if length:
                        out.append((doc_id, start, length, total, into, at))
                        ids_of.append(bytes(ids[4 * start:4 * (start + length)]))
            columns = list(zip(*out)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, types)), pa.array(ids_of, pa.binary())], names=[*names, "ids"])

    return rows.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
