"""Benchmark passages within documents, found through a positional inverted index.

Every ten consecutive words of a benchmark item are a phrase. The index lists,
for a term, the places in the documents where it stands, each with the words
around it. Only terms that phrases are looked up by are listed: the rarest one
of each phrase, as counted over all documents, and its second rarest. A place
in the list of the rarest term, moved back by the term's offset in the phrase,
is where the phrase would start. It does start there if the other terms stand
at their own offsets too.

Everything runs on built-in functions. The documents are read twice, once to
count terms and once to list places, and their texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberscope.llm.tables import LOWER, UPPER, read_table, write_and_reread

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE = 10  # words in a phrase; a shorter item is one phrase
FILTER_WORDS = 1 << 14  # 64-bit words of the term filter, at any number of terms
NEAR_SHARE = 0.8  # share of a phrase's words that must stand around its rarest terms to count as near


def word_hashes(text: Column) -> Column:
    """The words of a text in lower case, as hashes: runs of digits, letters and anything outside ASCII."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORDS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _windows(words: Column, size: int) -> Column:
    """Every ``size`` consecutive words, or all of a shorter list; nothing without words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.slice(words, i, size)))


def phrases_of(items: DataFrame, key: str = "item_id", text: str = "text", size: int = PHRASE) -> DataFrame:
    """``(item_id, phrase, terms)`` for the distinct phrases of each item; ``phrase`` names equal ``terms``."""
    rows = items.select(F.col(key).alias("item_id"), word_hashes(F.col(text)).alias("words"))
    return (rows.select("item_id", F.explode(_windows(F.col("words"), size)).alias("terms"))
                .select("item_id", F.xxhash64("terms").alias("phrase"), "terms").distinct())


def _bit(term: Column) -> tuple[Column, Column]:
    """Where a term's bit lies in the filter: the index of a 64-bit word, and that bit."""
    return (F.pmod(term, F.lit(FILTER_WORDS)).cast("int"),
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(term, 20), F.lit(64)).cast("int")))


def term_filter(terms: DataFrame) -> Column:
    """A filter of fixed size that lets all ``terms`` through, and few others while they are not many.

    At most ``FILTER_WORDS`` numbers reach the driver, however many terms there are.
    """
    word, bit = _bit(F.col("term"))
    bits = [0] * FILTER_WORDS
    for row in terms.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).collect():
        bits[row["word"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<bigint>")  # folded into one constant


def _passes(bits: Column, term: Column) -> Column:
    word, bit = _bit(term)
    return F.get(bits, word).bitwiseAND(bit) != 0


def term_counts(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """``(term, places)``: how often each of ``terms`` occurs in all documents, 0 included."""
    bits = term_filter(terms)
    found = docs.select(F.explode(F.filter(word_hashes(F.col(text)), lambda t: _passes(bits, t))).alias("term"))
    counts = found.groupBy("term").agg(F.count(F.lit(1)).alias("places"))
    return terms.join(counts, "term", "left").select("term", F.coalesce("places", F.lit(0)).alias("places"))


def rarest_terms(phrases: DataFrame, counts: DataFrame, lists: int = 2) -> DataFrame:
    """``(phrase, terms, term, offset, rank)``: the ``lists`` rarest terms of each phrase, the rarest with rank 1."""
    placed = phrases.select("phrase", "terms").dropDuplicates(["phrase"]).select(
        "phrase", "terms", F.posexplode("terms").alias("offset", "term"))
    order = Window.partitionBy("phrase").orderBy("places", "term", "offset")
    return (placed.join(counts, "term").withColumn("rank", F.row_number().over(order))
                  .filter(F.col("rank") <= lists).select("phrase", "terms", "term", "offset", "rank"))


def document_key(key: str, text: str) -> Column:
    """A hash that only repeated rows share."""
    return F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")))


def positional_index(docs: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text",
                     reach: int = PHRASE) -> DataFrame:
    """One row per document: ``doc_id``, ``document``, ``n_words`` and its ``places``.

    ``places`` lists where ``terms`` stand (and the few others that the filter lets through), each with the
    ``reach - 1`` words on either side.
    """
    bits = term_filter(terms)
    rows = docs.select(F.col(key).alias("doc_id"), document_key(key, text).alias("document"),
                       F.array(word_hashes(F.col(text))).alias("words"))

    def places(words: Column) -> Column:
        at = F.filter(F.transform(words, lambda t, i: F.when(_passes(bits, t), i)), lambda i: i.isNotNull())
        return F.struct(F.size(words).cast("bigint").alias("n_words"), F.transform(at, lambda i: F.struct(
            i.alias("at"), F.get(words, i).alias("term"),
            F.least(i, F.lit(reach - 1)).alias("before"),
            F.slice(words, F.greatest(i - reach + 2, F.lit(1)), F.least(i, F.lit(reach - 1)) + reach).alias("around"),
        )).alias("places"))

    return rows.select("doc_id", "document", F.get(F.transform("words", places), 0).alias("found")).select(
        "doc_id", "document", "found.*")


def phrase_matches(index: DataFrame, anchors: DataFrame, near_share: float = NEAR_SHARE) -> DataFrame:
    """``(document, phrase, start, length, exact)``: the phrases that stand in documents, or whose words do nearly.

    ``exact`` matches have every term at its offset from ``start``. The others have at least ``near_share`` of
    the phrase's different words around one of its two rarest terms, in any order.
    """
    places = index.select("document", F.explode("places").alias("place")).select("document", "place.*")
    met = places.join(anchors, "term").withColumns({
        "start": F.col("at") - F.col("offset"), "length": F.size("terms"), "first": F.col("before") - F.col("offset")})
    # Lists are intersected at the place itself: the neighbours tell whether the other terms' lists hold theirs.
    exact = (F.col("first") >= 0) & (F.slice("around", F.greatest("first", F.lit(0)) + 1, F.col("length")) == F.col("terms"))
    near = F.size(F.array_intersect("terms", "around")) >= near_share * F.size(F.array_distinct("terms"))
    return (met.withColumn("exact", exact).filter((F.col("exact") & (F.col("rank") == 1)) | (~F.col("exact") & near))
               .select("document", "phrase", "start", "length", "exact"))


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the ``(start, end)`` spans."""
    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), none, lambda done, s: F.struct(
        (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["reach"]), F.lit(0))).alias("words"),
        F.greatest(s["end"], done["reach"]).alias("reach")), lambda done: done["words"].cast("bigint"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text", phrase_words: int = PHRASE) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``n_near`` and ``contaminated``.

    ``n_hit`` counts the words that lie in a phrase of a benchmark item, ``items`` lists the items whose
    phrases occur, sorted as texts, and ``n_near`` counts places that hold most words of a phrase without
    holding the phrase. Null and empty texts have no words, and items without words match nothing. Repeated
    rows of a document each get the same result; repeated items count once.
    """
    phrases = write_and_reread(phrases_of(items, item_key, item_text, phrase_words), "phrases")
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    counts = write_and_reread(term_counts(docs, terms, text), "term-counts")
    anchors = write_and_reread(rarest_terms(phrases, counts), "phrase-anchors")
    index = write_and_reread(positional_index(docs, anchors.select("term").distinct(), key, text, phrase_words),
                             "positional-index")
    matches = write_and_reread(phrase_matches(index, anchors).distinct(), "phrase-matches")
    exact = matches.filter("exact")
    hits = exact.groupBy("document").agg(F.collect_set(F.struct(
        F.col("start"), (F.col("start") + F.col("length")).alias("end"))).alias("spans"))
    of_items = (exact.select("document", "phrase").distinct().join(phrases.select("phrase", "item_id"), "phrase")
                     .groupBy("document").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    near = matches.filter("not exact").groupBy("document").agg(F.count_distinct("start").alias("n_near"))
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0).cast("bigint"))
    rows = index.select("doc_id", "document", "n_words")
    return (rows.join(hits, "document", "left").join(of_items, "document", "left").join(near, "document", "left")
                .select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                        F.coalesce("n_near", F.lit(0)).alias("n_near"), (n_hit > 0).alias("contaminated")))


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overlap of every document with all benchmark items, the items as their number and a digest."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")
