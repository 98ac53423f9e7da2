"""Quality rules over documents and the lines that they share with others of their host.

Every expression here is a built-in Spark function. Each document is read
once; what follows works on hashes and counts.

A line counts as boilerplate of a host when many different documents of the
host hold it. Copies of one text share all their lines too, but they also
share most of their sketches (the smallest hashes of their five-word windows),
so together they count as one document; removing copies is the task of
near-duplicate detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.llm.tables import SPACES, free_name, read_table, words_of, write_and_reread

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
WINDOW = 5  # words in a window that may repeat within a text
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LINE_MIN_DOCUMENTS = 5  # a line in fewer different documents of its host is never boilerplate
LINE_MAX_SHARE = 0.005  # share of a host's documents that may hold a line
SKETCHES = 32  # window hashes that stand for a document
MIN_REMAINING_SHARE = 0.2  # a document keeping less of its words without boilerplate is depleted


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def window_hashes(words: Column) -> Column:
    """One hash per window of five words, in text order; none for shorter texts."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    positions = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    return _let(hashes, lambda h: F.transform(
        positions, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur at least twice in the text."""
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = _let(pairs, lambda s: F.array_sort(F.transform(
        F.filter(F.transform(s, lambda x, k: F.struct(
            x["i"].alias("i"),
            (F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
             | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
            lambda x: x["twice"]),
        lambda x: x["i"])))
    covered = _let(starts, lambda at: F.aggregate(
        F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(covered)


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda l: _without(l, WHITE) != "")


def normalised_line_hash(line: Column) -> Column:
    """Hash of a line in lower case with its white space evened out."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), SPACES, " ")))


def row_key(key: str, text: str, host: str) -> Column:
    """A hash that only repeated rows share."""
    return F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")), F.col(host))


def document_profiles(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document: counts for the base rules, its sketches, and its lines as hash and word count.

    A null text is empty; documents without a host form a host of their own.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(host).alias("host"),
                       row_key(key, text, host).alias("row_key"), F.coalesce(F.col(text), F.lit("")).alias("body"),
                       words_of(F.col(text)).alias("words"), _lines(F.col(text)).alias("lines"))
    rows = rows.withColumn("windows", window_hashes(F.col("words")))
    return rows.select(
        "doc_id", "host", "row_key",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(_without(F.col("body"), WHITE)).cast("bigint").alias("word_chars"),
        (F.length("body") - F.length(_without(F.col("body"), SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"),
        F.when(F.size("windows") == 0, F.array(F.xxhash64("body"))).otherwise(
            F.slice(F.sort_array(F.array_distinct("windows")), 1, SKETCHES)).alias("sketches"),
        F.transform("lines", lambda l: F.struct(
            normalised_line_hash(l).alias("line"), F.size(words_of(l)).alias("n"))).alias("lines"))


def boilerplate_lines(profiles: DataFrame, min_documents: int = LINE_MIN_DOCUMENTS,
                      max_share: float = LINE_MAX_SHARE) -> DataFrame:
    """``(host, line)`` of the lines that more different documents hold than their host's limits allow.

    A holder that shares over two thirds of its sketches with ``n`` holders,
    itself included, counts as ``1 / n`` document, so a group of copies adds
    up to about one. Documents with equal sketches count once in the host's size.
    """
    profiles = profiles.withColumn("document", F.xxhash64("sketches"))
    held = profiles.select("host", "document", F.explode(
        F.array_distinct(F.transform("lines", lambda l: l["line"]))).alias("line"))
    hosts = (profiles.select("host", "document").distinct()
                     .groupBy("host").agg((max_share * F.count(F.lit(1))).alias("allowed")))
    # No line has more different holders than holders, so the others end here.
    frequent = (held.groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders"))
                    .filter(F.col("holders") >= min_documents).join(hosts, "host")
                    .filter(F.col("holders") > F.col("allowed")).drop("holders"))
    # Repeats are dropped by the holder's own key, so that the holders of one common line spread over all tasks.
    holders = held.join(frequent, ["host", "line"]).withColumn("holder", F.xxhash64("host", "line", "document")) \
                  .dropDuplicates(["holder"])
    sketches = profiles.select("document", "sketches").dropDuplicates(["document"])
    holders = write_and_reread(holders.join(sketches, "document").drop("document"), "line-holders")
    values = holders.select("holder", F.explode("sketches").alias("sketch"), "host", "line").select(
        "holder", F.xxhash64("host", "line", "sketch").alias("value"))
    # Written first, so that a value with very many holders can be split in the join.
    shared = write_and_reread(values.groupBy("value").agg(F.count(F.lit(1)).alias("alike")).filter("alike > 1"), "shared-sketches")
    alike = values.join(shared, "value").groupBy("holder").agg(F.sort_array(F.collect_list("alike"), asc=False).alias("alike"))
    copies = F.coalesce(F.get("alike", F.floor(F.size("sketches") * 2 / 3).cast("int")), F.lit(1))
    different = holders.join(alike, "holder", "left").select("host", "line", "allowed", (1 / copies).alias("part")) \
                       .groupBy("host", "line", "allowed").agg(F.round(F.sum("part"), 6).alias("different"))
    return different.filter((F.col("different") >= min_documents) & (F.col("different") > F.col("allowed"))).select(
        "host", "line")


def judge_documents(profiles: DataFrame) -> DataFrame:
    """One row per profile with ``base_failed``, the ``removed`` line hashes and the verdict ``kept``.

    Documents with under ten words, or with over a fifth of their words in
    repeated windows, fail the base rules. Others are rejected if less than a
    fifth of their words remains once the host's boilerplate lines are gone.
    """
    lines = (profiles.dropDuplicates(["row_key"]).select("row_key", "host", F.explode("lines").alias("l"))
                     .select("row_key", "host", "l.line", "l.n"))
    removed = (lines.join(boilerplate_lines(profiles), ["host", "line"])
                    .groupBy("row_key").agg(F.collect_set("line").alias("removed"), F.sum("n").alias("removed_words")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left_over = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return profiles.drop("lines").join(removed, "row_key", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (left_over >= MIN_REMAINING_SHARE * F.col("n_words"))).alias("kept"),
        F.coalesce("removed_words", F.lit(0)).cast("bigint").alias("removed_words"), "row_key", "removed")


def apply_line_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                     length: str = "n_chars") -> DataFrame:
    """``docs`` without rejected documents and without boilerplate lines in the texts of the others.

    ``length`` is set anew for texts that lost lines. Columns stay as they were.
    """
    judged = judge_documents(write_and_reread(document_profiles(docs, key, text, host), "line-profiles"))
    kept_key, removed = free_name(docs, "kept_key"), free_name(docs, "removed_lines")
    kept = judged.filter("kept").dropDuplicates(["row_key"]).select(
        F.col("row_key").alias(kept_key), F.col("removed").alias(removed))
    rows = docs.join(kept, row_key(key, text, host) == F.col(kept_key))
    clean = F.array_join(F.filter(F.split(text, "\n"), lambda l: ~F.array_contains(
        removed, normalised_line_hash(l))), "\n")
    rows = rows.withColumn(text, F.when(F.size(removed) > 0, clean).otherwise(F.col(text)))
    return rows.select(*[F.when(F.size(removed) > 0, F.length(text)).otherwise(F.col(c)).cast(t).alias(c)
                         if c == length else F.col(c) for c, t in docs.dtypes])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    profiles = write_and_reread(document_profiles(read_table(spark, data_dir, "documents")), "line-profiles")
    return judge_documents(profiles).drop("row_key", "removed")
