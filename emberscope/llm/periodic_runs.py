"""Stretches of text that repeat themselves with a fixed period, and texts without the repeats.

A run is a stretch of words in which every word equals the one ``period`` words
before it, over at least two periods, and that no neighbouring word extends.
Loops of generated text, copied table rows and pasted paragraphs all look so.

The search goes over a text once, word by word. Each word meets the earlier
places where the same few words stood; the distance to such a place is a lag,
a diagonal in the table of the text against itself. Only diagonals that match
right now are kept, each with its length so far. One that stops matching gives
its run at once if it was long enough, and is forgotten.

A text that repeats the same few words very often has too many diagonals for
that. There, diagonals are looked for only at the first word of blocks, half
as long as the lag, as each match of a run must cover such a block. Their
lengths follow from comparisons of whole blocks. Both ways find the same runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.llm.tables import read_table, text_slices

MIN_WORDS = 12  # a shorter run is ordinary speech
MATCH = MIN_WORDS // 2  # a run of MIN_WORDS words or more matches itself over at least so many
MEETINGS = 24  # earlier places per word, on average, up to which diagonals are followed word by word
SPAN = 1 << 21  # (block, lag) pairs compared at once

RESULT = ("doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
          "collapsed string")


def _long_enough(length: int, period: int) -> bool:
    return length >= max(MIN_WORDS, 2 * period)


def follow_diagonals(windows: np.ndarray, places: np.ndarray) -> dict[tuple[int, int], int]:
    """Runs as ``{(start, length): period}``, from the ``places`` whose window of ``MATCH`` words occurs repeatedly."""
    runs: dict[tuple[int, int], int] = {}
    earlier: dict[int, list[int]] = {}
    active: dict[int, int] = {}
    last = -1

    def end(lag: int, matched: int) -> None:
        length = matched + MATCH - 1 + lag
        if _long_enough(length, lag):
            run = (last + MATCH - length, length)
            runs[run] = min(lag, runs.get(run, lag))

    for place, window in zip(places.tolist(), windows[places].tolist()):
        if place != last + 1:
            for lag, matched in active.items():
                end(lag, matched)
            active = {}
        seen = earlier.setdefault(window, [])
        grown = {place - at: active.get(place - at, 0) + 1 for at in seen}
        for lag, matched in active.items():
            if lag not in grown:
                end(lag, matched)
        active, last = grown, place
        seen.append(place)
    for lag, matched in active.items():
        end(lag, matched)
    return runs


def _block_names(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number per position that names the block of so many words from there on."""
    names = [np.unique(words, return_inverse=True)[1]]
    while 2 << len(names) <= 2 * len(words):
        size, short = 1 << (len(names) - 1), names[-1]
        pairs = short[:-size].astype(np.int64) * (int(short.max()) + 1) + short[size:]
        names.append(np.unique(pairs, return_inverse=True)[1])
    return [n.astype(np.int32) for n in names]


def _matched(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words match from ``left`` and ``right`` on, or before them."""
    n, total = len(names[0]), np.zeros(len(left), dtype=np.int64)
    for k in range(len(names) - 1, -1, -1):
        size = 1 << k
        a, b = (left + total, right + total) if forward else (left - total - size, right - total - size)
        inside = (b + size <= n) & (a >= 0)
        same = np.zeros(len(left), dtype=bool)
        same[inside] = names[k][a[inside]] == names[k][b[inside]]
        total += size * same
    return total


def compare_blocks(words: np.ndarray) -> dict[tuple[int, int], int]:
    """The same runs as :func:`follow_diagonals`, in a time that hardly depends on how often words repeat."""
    names, n = _block_names(words), len(words)
    runs: dict[tuple[int, int], int] = {}
    low, high, level = 1, 8, 1
    while low <= n // 2:
        lags, size = np.arange(low, high), 1 << level
        starts = np.arange(0, n - size + 1, size)
        step = max(1, SPAN // len(lags))
        for at in range(0, len(starts), step):
            right, lag = (x.ravel() for x in np.broadcast_arrays(starts[at:at + step, None], lags[None, :]))
            right, lag = right[right >= lag], lag[right >= lag]
            same = names[level][right] == names[level][right - lag]
            right, lag = right[same], lag[same]
            back = np.maximum(right - size, lag)  # a match is measured once, from its first whole block
            first = (back != right - size) | (names[level][back] != names[level][back - lag])
            right, lag = right[first], lag[first]
            before = _matched(names, right - lag, right, forward=False)
            length = before + _matched(names, right - lag, right, forward=True) + lag
            long = length >= np.maximum(MIN_WORDS, 2 * lag)
            found = np.stack([(right - lag - before)[long], length[long], lag[long]], axis=1)
            for start, whole, period in np.unique(found, axis=0).tolist():
                runs[start, whole] = min(period, runs.get((start, whole), period))
        low, high, level = high, 2 * high, level + 1
    return runs


def repetition_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a text given as one integer per word, in order."""
    if len(words) < MIN_WORDS:
        return []
    hashes = words.view(np.uint64)
    windows = np.zeros(len(words) - MATCH + 1, dtype=np.uint64)
    for k in range(MATCH):
        windows = (windows ^ hashes[k:len(windows) + k]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    order = np.sort(windows)
    if not (order[1:] == order[:-1]).any():
        return []
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if int((counts * (counts - 1)).sum()) // 2 > MEETINGS * len(words):
        runs = compare_blocks(words)
    else:
        runs = follow_diagonals(windows, np.flatnonzero(counts[which] > 1))
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text with single spaces, in which only the first period of each run is left."""
    if not runs:
        return b" ".join(words).decode()
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return b" ".join([words[i] for i in kept]).decode()


def find_repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, its ``runs`` in text order, and the ``collapsed`` text.

    Words are separated by ASCII white space. Null, empty and short texts have no runs; their collapsed text
    holds their words. Repeated rows and rows without an id are treated like any other. Each document is
    handled by itself, in memory proportional to its length, so nothing is shuffled.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                counts, found, collapsed = [], [], []
                for words in (t.encode().split() for t in texts):
                    runs = repetition_runs(np.fromiter(map(hash, words), dtype=np.int64, count=len(words)))
                    counts.append(len(words))
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    collapsed.append(without_repeats(words, runs))
                run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts, pa.int64()),
                     pa.array(found, pa.list_(run)), pa.array(collapsed, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(search, RESULT)


def repetition_digest(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Among runs of equal length the first one counts, then the one with the shortest period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    rows = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = -F.col("longest.order"), F.col("longest.period")
    return rows.select("doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"),
                       period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")


def document_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest of all repetitions in ``documents``."""
    return repetition_digest(find_repetitions(read_table(spark, data_dir, "documents")))
