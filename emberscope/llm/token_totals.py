"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so a batch of changes only adds to them: an inserted document
counts its tokens and itself once, a deleted one takes both back, and a
revised count adds the difference. A committed batch is one small table of
such sums and a row that only marks the batch. Its rows carry the batch's id,
an id of the attempt and the number of rows that the attempt wrote. Reading
takes one whole attempt per batch, and a batch that has one is never written
again. So it may be committed again after a failure, or twice by mistake, with
the same rows or others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.llm.byte_bpe import encoder
from emberscope.llm.tables import free_name, text_slices, write_and_reread

GROUPS = ["source", "lang", "tokenizer_version"]
LEDGER_SCHEMA = ("batch_id string, attempt string, attempt_rows bigint, source string, lang string, "
                 "tokenizer_version string, documents bigint, tokens bigint")


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text in place of the text. Null texts have none."""
    kept, counted = [c for c in docs.columns if c not in (text, to)], free_name(docs, "counted_text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer).ids
        for batch in batches:
            for start, texts in text_slices(batch, counted):
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([len(ids(t)) for t in texts], pa.int64())],
                    names=[*part.schema.names[:-1], to])

    rows = docs.select(*kept, F.col(text).alias(counted))
    return rows.mapInArrow(count, rows.drop(counted).schema.add(to, "long"))


def signed_sums(changes: DataFrame) -> DataFrame:
    """What ``changes`` add to the totals of each group.

    A change has the columns ``source``, ``lang``, ``tokenizer_version``,
    ``old_tokens`` (null for an insert) and ``new_tokens`` (null for a
    delete). A row with neither changes nothing. Nulls in the grouping
    columns form groups of their own. Partial sums are built before the
    shuffle, so a group may hold any share of the rows.
    """
    there = lambda c: F.col(c).isNotNull().cast("bigint")
    amount = lambda c: F.coalesce(F.col(c).cast("bigint"), F.lit(0))
    sums = changes.groupBy(*GROUPS).agg(
        F.sum(there("new_tokens") - there("old_tokens")).alias("documents"),
        F.sum(amount("new_tokens") - amount("old_tokens")).alias("tokens"))
    return sums.filter((F.col("documents") != 0) | (F.col("tokens") != 0))


def whole_attempts(committed: DataFrame) -> DataFrame:
    """``(batch_id, attempt)`` of the first attempt, in order of its id, that wrote all of its rows."""
    attempts = committed.groupBy("batch_id", "attempt").agg(
        F.count(F.lit(1)).alias("found"), F.max("attempt_rows").alias("attempt_rows"))
    return attempts.filter("found = attempt_rows").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def is_committed(spark: SparkSession, ledger: str, batch_id: str) -> bool:
    """Whether the ledger folder holds the whole batch; a folder that doesn't exist yet holds none."""
    try:
        committed = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return not whole_attempts(committed.filter(F.col("batch_id") == batch_id)).isEmpty()


def commit_batch(changes: DataFrame, ledger: str, batch_id: str) -> None:
    """Add a batch of changes to the ledger folder. A batch that is there already stays as it is.

    Batches without changes are recorded too. One batch must not be committed by two jobs at the same time.
    """
    spark = changes.sparkSession
    if is_committed(spark, ledger, batch_id):
        return
    mark = spark.createDataFrame([(None, None, None, 0, 0)], "source string, lang string, tokenizer_version string, "
                                                             "documents bigint, tokens bigint")
    sums = write_and_reread(signed_sums(changes).union(mark), "batch-sums")
    rows = sums.select(F.lit(batch_id).alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"),
                       F.lit(sums.count()).cast("bigint").alias("attempt_rows"), *GROUPS, "documents", "tokens")
    rows.write.mode("append").parquet(ledger)


def read_totals(committed: DataFrame) -> DataFrame:
    """The totals of all groups that still have documents or tokens, from the rows of a ledger."""
    sums = committed.join(whole_attempts(committed), ["batch_id", "attempt"]).groupBy(*GROUPS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.filter((F.col("documents") != 0) | (F.col("tokens") != 0))


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Current totals of the ledger folder."""
    return read_totals(spark.read.schema(LEDGER_SCHEMA).parquet(ledger))
