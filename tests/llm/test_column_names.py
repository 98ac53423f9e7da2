"""Operators on tables whose own columns are named like those that the operators add for a while."""

from pyspark.sql import functions as F

from emberscope.llm import line_rules, near_duplicates, token_totals
from emberscope.llm.byte_bpe import tokenizer_file

NAMES = ["kept_key", "removed_lines", "kept_doc", "kept_text", "counted_text", "page_html"]


def test_clashing_columns_stay_as_they_were(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "s", len(text)), (2, text, "s", len(text))], "doc_id long, text string, source string, n_chars int")
    docs = docs.withColumns({name: F.lit(name) for name in NAMES})
    for result, rows in ((line_rules.apply_line_rules(docs), 2), (near_duplicates.drop_near_duplicates(docs), 1),
                         (token_totals.count_tokens(docs, tokenizer_file()), 2)):
        found = result.collect()
        assert len(found) == rows
        assert all(r[name] == name for r in found for name in NAMES)
