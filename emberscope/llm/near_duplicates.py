"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of minhash
tuples are computed per set, ``left`` and ``right``; every pair of one left and
one right tuple is the key of a hash table. ``m + m`` tuples thus serve
``m * m`` tables, so that the number of minhashes grows with the square root
of what separate tables would need.

Steps, all on hashes:

1. Documents with equal sets collapse into one class, so exact copies cost nothing later.
2. Classes that share a left and a right tuple with others get the joined keys.
3. In each table cell, every class is compared with a few centres of the cell, full set
   against full set. Confirmed pairs are links, and links form components.
4. Classes of one cell that are still in different components are compared
   where they share one of their rarest shingles, as similar sets must, so that
   no link is lost to the choice of centres. Pairs inside a component are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.llm.tables import LOWER, UPPER, free_name, read_table, words_of, write_and_reread

TUPLES = 16  # tuples on each side; tables = TUPLES ** 2. About 2 in 100,000 pairs at 80 percent share no table cell
TUPLE_SIZE = 3  # minhashes in a tuple; a table key holds twice as many
CENTRES = 4  # centres that the tables of one cell group choose among
ROUNDS = 2  # rounds of comparisons with centres
PERCENT = 80  # links need 100 * intersection >= PERCENT * union


def shingle_hashes(text: Column, size: int) -> Column:
    """The distinct shingles of ``size`` words, hashed. A shorter text is one shingle; without words there is none."""
    words = F.transform(words_of(F.translate(text, UPPER, LOWER)), lambda w: F.xxhash64(w))
    return F.transform(F.array(words), lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).when(
        F.size(h) < size, F.array(F.xxhash64(h))).otherwise(F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)])))))[0]


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _minhash_tuples(values: np.ndarray, factors: np.ndarray, tuple_size: int) -> np.ndarray:
    """One 64-bit hash per tuple of minhashes of a non-empty set, in bounded blocks of the set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(values), 4096):
        mixed = values[at:at + 4096, None] * factors[None, :]
        mixed ^= mixed >> np.uint64(32)
        np.minimum(least, mixed.min(axis=0), out=least)
    out = np.zeros(len(factors) // tuple_size, dtype=np.uint64)
    for part in least.reshape(-1, tuple_size).T:
        out = _mix(out + part)
    return out


def set_sketches(docs: DataFrame, key: str, text: str, size: int, tuples: int = TUPLES,
                 tuple_size: int = TUPLE_SIZE) -> DataFrame:
    """Per document: its set's size, a 128-bit name of the set (null if empty) and the hashes of its tuples."""
    factors = np.random.default_rng(7).integers(1, 2 ** 63, 2 * tuples * tuple_size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column(2)
            flat = shingles.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.cumsum(np.concatenate([[0], shingles.value_lengths().to_numpy(zero_copy_only=False)]))
            names, hashes = [], []
            for a, b in zip(ends, ends[1:]):
                values = _mix(flat[a:b])
                if a == b:
                    names.append(None)
                    hashes.append([])
                    continue
                names.append(values.sum().tobytes() + _mix(values ^ np.uint64(b - a)).sum().tobytes())
                hashes.append(_minhash_tuples(values, factors, tuple_size).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(names, pa.binary()),
                 pa.array(hashes, pa.list_(pa.int64()))], names=["doc_id", "text_key", "n_shingles", "node", "tuples"])

    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), text_key(F.col(text)).alias("text_key"),
                       shingle_hashes(F.col(text), size).alias("shingles"))
    return rows.mapInArrow(
        sketch, "doc_id bigint, text_key bigint, n_shingles bigint, node binary, tuples array<bigint>")


def _shared(rows: DataFrame, cell: str) -> DataFrame:
    """The rows whose ``cell`` occurs more than once."""
    common = rows.groupBy(cell).agg(F.count(F.lit(1)).alias("members")).filter("members > 1").select(cell)
    return rows.join(common, cell)


def table_cells(nodes: DataFrame, tuples: int = TUPLES) -> DataFrame:
    """``(cell, node)`` for every table cell that holds several nodes.

    A table key can only be shared by nodes that share both of its tuples,
    so tuples that occur once are dropped before the keys are formed.
    """
    single = nodes.select("node", F.posexplode("tuples").alias("at", "value"))
    single = single.select("node", "at", F.xxhash64("at", "value").alias("half"))
    sides = _shared(single, "half").groupBy("node").agg(
        F.collect_set(F.when(F.col("at") < tuples, F.col("half"))).alias("left"),
        F.collect_set(F.when(F.col("at") >= tuples, F.col("half"))).alias("right"))
    keys = (sides.select("node", F.explode("left").alias("l"), "right")
                 .select("node", "l", F.explode("right").alias("r"))
                 .select("node", F.xxhash64("l", "r").alias("cell")))
    return _shared(keys, "cell")


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the links ``(a, b)``; nodes that reach each other have one label.

    In every round each node joins the neighbour that a new hash ranks first, itself included, and the links
    between the merged nodes go on. About half of the nodes disappear each time, in a chain as in a star, so the
    number of rounds grows with the logarithm of the largest component and all rounds together cost about two.
    The label is one of the component's nodes.
    """
    edges = write_and_reread(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    merges = []
    while not edges.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(F.lit(len(merges)), node), node.alias("node"))
        first = F.least(rank(F.col("a")), F.min(rank(F.col("b"))))
        merged = write_and_reread(edges.groupBy("a").agg(first["node"].alias("label")).withColumnRenamed("a", "node"), "merges")
        merges.append(merged)
        left = merged.select(F.col("node").alias("a"), F.col("label").alias("to_a"))
        right = merged.select(F.col("node").alias("b"), F.col("label").alias("to_b"))
        edges = write_and_reread(edges.join(left, "a").join(right, "b").filter("to_a != to_b").select(
            F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = merges.pop()
    while merges:  # from the few nodes of the last round back to all
        beyond = labels.select(F.col("node").alias("label"), F.col("label").alias("beyond"))
        labels = merges.pop().join(beyond, "label", "left").select("node", F.coalesce("beyond", "label").alias("label"))
        if len(merges) % 6 == 5:
            labels = write_and_reread(labels, "labels")
    return write_and_reread(labels, "labels")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    # Sets too different in size can't be similar, so their pairs end before the intersection.
    least, most = F.least(F.size("of_a"), F.size("of_b")), F.greatest(F.size("of_a"), F.size("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return (pairs.join(a, "a").join(b, "b").filter(100 * least >= percent * most)
                 .filter(100 * both >= percent * union).select("a", "b"))


def _pair(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def rare_shingle_pairs(members: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs ``(a, b)`` of ``members`` (node, label) with different labels that may be similar enough.

    Sets are ordered by how many members hold a shingle, rarest first. Two
    sets that share ``percent`` of their union also share one of the first
    ``100 - percent`` percent of each set. A passage in many texts comes last
    in this order, so it brings no pairs together.
    """
    size = F.size("shingles").cast("bigint")
    held = sets.join(members, "node").select("node", "label", size.alias("n"), F.explode("shingles").alias("shingle"))
    shared = write_and_reread(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1"),
                              "shared-shingles")
    ordered = held.join(shared, "shingle").groupBy("node", "label", "n").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("order"))
    alone = F.col("n") - F.size("order")  # shingles without another holder come before all others
    first = F.floor(F.col("n") * (100 - percent) / 100) + 1 - alone
    keys = ordered.select("node", "label", "n", alone.alias("alone"), F.posexplode(
        F.slice("order", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))["shingle"]).alias("at", "shingle"))
    left = F.col("n") - F.col("alone") - F.col("at")
    keys = write_and_reread(keys.select("node", "label", "n", "shingle", left.alias("left")),
                            "rare-shingles")
    split = keys.groupBy("shingle").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).filter("lo < hi")
    keys = write_and_reread(keys.join(split.select("shingle"), "shingle"), "rare-shingles")
    other = keys.select("shingle", F.col("node").alias("other"), F.col("label").alias("other_label"), F.col("n").alias("m"),
                        F.col("left").alias("other_left"))
    # At the first shingle that two sets share, no more can be common than what is left from there on.
    near = (F.col("label") < F.col("other_label")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & (
        (100 + percent) * F.least("left", "other_left") >= percent * (F.col("n") + F.col("m")))
    return keys.join(other, "shingle").filter(near).select(*_pair(F.col("node"), F.col("other")))


def link_components(cells: DataFrame, sets: DataFrame, percent: int = PERCENT, centres: int = CENTRES,
                    rounds: int = ROUNDS) -> DataFrame:
    """``(node, label)`` of all nodes with a link, from comparisons within table cells."""
    links = tried = labels = None
    for turn in range(rounds + 1):
        members = cells.withColumn("label", F.col("node")) if labels is None else (
            cells.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
        if turn:  # cells that lie in one component have nothing left to find
            split = members.groupBy("cell").agg(F.min("label").alias("lo"), F.max("label").alias("hi")) \
                           .filter("lo < hi").select("cell")
            members = write_and_reread(members.join(split, "cell"), "open-cells")
        if turn < rounds:
            order = F.xxhash64("node", F.pmod("cell", F.lit(centres)), F.lit(turn))
            centre = members.groupBy("cell").agg(F.min_by(F.struct("node", "label"), order).alias("centre"))
            pairs = (members.join(centre, "cell").filter(F.col("label") != F.col("centre.label"))
                            .select(*_pair(F.col("node"), F.col("centre.node"))))
        else:
            pairs = rare_shingle_pairs(members.select("node", "label").distinct(), sets, percent)
        pairs = pairs.distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = write_and_reread(pairs, "pairs")
        found = confirm(pairs, sets, percent)
        links = write_and_reread(found if links is None else links.union(found), "links")
        tried = pairs if tried is None else tried.union(pairs)
        labels = components(links)
    return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key``.

    ``component_id`` is the smallest id that the document reaches over links,
    itself included; the document that has it is ``kept``. Null and blank
    texts have no shingles and no links. Rows without an id count as the
    last of their component; alone they are kept. Repeated rows stay and
    share their component.
    """
    sketches = write_and_reread(set_sketches(docs, key, text, shingle_words), "sketches")
    nodes = sketches.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("example"), F.first("tuples").alias("tuples"))
    cells = write_and_reread(table_cells(nodes), "cells")
    examples = nodes.join(cells.select("node").distinct(), "node", "left_semi").select("node", "example.*")
    keyed = docs.select(F.col(key).cast("bigint").alias("of_doc"), text_key(F.col(text)).alias("of_text"),
                        F.col(text).alias("body"))
    sets = examples.join(keyed, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")))
    sets = write_and_reread(sets.select("node", "body").dropDuplicates(["node"])
                                .select("node", shingle_hashes(F.col("body"), shingle_words).alias("shingles")), "sets")
    labels = link_components(cells, sets, percent)
    labelled = sketches.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = write_and_reread(  # written first, so that a large group can be split in the join below
        labelled.filter("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest")), "smallest")
    component = F.coalesce("smallest", "doc_id")
    return labelled.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_key", "label")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near or exact copies. Documents without words all stay."""
    found = near_duplicates(docs, key, text, **options).filter("kept")
    alone = found.filter("label is null").select("doc_id", "text_key").distinct()
    chosen = found.filter("label is not null").dropDuplicates(["label"]).select("doc_id", "text_key")
    kept_doc, kept_text = free_name(docs, "kept_doc"), free_name(docs, "kept_text")
    chosen = alone.union(chosen).select(F.col("doc_id").alias(kept_doc), F.col("text_key").alias(kept_text))
    same = docs[key].cast("bigint").eqNullSafe(F.col(kept_doc)) & (text_key(docs[text]) == F.col(kept_text))
    rows = docs.join(chosen, same)
    with_words = F.size(words_of(F.col(text))) > 0
    copies = rows.filter(with_words).dropDuplicates([kept_doc, kept_text])
    return copies.union(rows.filter(~with_words)).select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents over two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2).drop("text_key", "label")
