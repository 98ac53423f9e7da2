"""Near-duplicates and quality rules against plain Python versions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from emberscope.llm import line_rules, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCS)


def shingles(text, size):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_components(rows, size):
    sets = [(i, shingles(t, size)) for i, t in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a][1] & sets[b][1])
            if both and 100 * both >= 80 * len(sets[a][1] | sets[b][1]):
                root[find(a)] = find(b)
    ids = {}
    for a, (i, _) in enumerate(sets):
        ids[find(a)] = min(i, ids.get(find(a), i))
    return {(i, len(s), ids[find(a)]) for a, (i, s) in enumerate(sets)}


@pytest.mark.parametrize("size", [2, 5])
def test_components_equal_those_of_all_pairs(spark, size):
    draw = random.Random(size)
    rows, bases = [], [[f"w{draw.randrange(3000)}" for _ in range(draw.choice([8, 40, 200]))] for _ in range(12)]
    for i in range(150):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 8])):
            words[draw.randrange(len(words))] = f"n{draw.randrange(10 ** 6)}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, " "), rows[0]]
    docs = documents(spark, [(i, t, "s") for i, t in rows]).withColumn("label", F.lit("clash")).withColumn("node", F.lit(1))
    found = near_duplicates.near_duplicates(docs, shingle_words=size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == brute_components(rows, size)
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_duplicates.drop_near_duplicates(docs, shingle_words=size)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in brute_components(rows, size)})


def test_similar_pairs_share_a_table_cell():
    apart = (1 - 0.8 ** near_duplicates.TUPLE_SIZE) ** near_duplicates.TUPLES  # no common tuple on one side
    assert 1 - (1 - apart) ** 2 < 1e-4


def counts(text):
    words, lines = WORD.findall(text or ""), [l for l in (text or "").split("\n") if WORD.search(l)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_equal_a_plain_version(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "a b c d e a b c d e", "x " * 40, "#a *b\n#a *b\n\n   \U0001f389 z"]
    texts += [" ".join(draw.choice(["a", "b", "c\n", "\t#", "|e"]) for _ in range(draw.randrange(60))) for _ in range(80)]
    docs = documents(spark, [(i, t, None if i % 7 == 0 else "s") for i, t in enumerate(texts)])
    profiles = line_rules.document_profiles(docs)
    found = {r.doc_id: r for r in line_rules.judge_documents(profiles).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r, expected = found[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark):
    draw = random.Random(8)
    prose = lambda n: " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))
    menu = "home news about contact imprint privacy terms login help search"
    rows = [(i, f"{prose(30)}\n{menu}", "site") for i in range(40)]
    rows += [(100, f"{menu}\n{prose(1)}", "site"), (101, prose(30), "site"), (102, f"{prose(30)}\n{menu}", "other")]
    out = {r.doc_id: r for r in line_rules.apply_line_rules(documents(spark, rows)).collect()}
    assert sorted(out) == [*range(40), 101, 102]
    assert menu not in out[0].text and menu in out[102].text
    assert out[0].n_chars == len(out[0].text)


def test_copies_do_not_hide_boilerplate(spark):
    draw = random.Random(9)
    prose = lambda n: " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))
    menu = "home news about contact imprint privacy terms login help search"
    pages = [f"{prose(40)}\n{menu}" for _ in range(20)]
    rows = [(i, page, "site") for i, page in enumerate(pages + pages[:2] * 40)]
    out = line_rules.apply_line_rules(documents(spark, rows)).collect()
    assert len(out) == len(rows) and not any(menu in r.text for r in out)


def test_groups_of_near_copies_keep_their_lines(spark):
    draw = random.Random(10)
    rows = []
    for group, size in enumerate([6, 8, 10] * 100 + [800]):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(300)]
        for _ in range(size):
            copy = list(words)
            for at in draw.sample(range(300), 4):
                copy[at] = f"n{draw.randrange(10 ** 6)}"
            text = "\n".join(" ".join(copy[i:i + 10]) for i in range(0, 300, 10))
            rows.append((len(rows), text, f"site {group}"))
    profiles = line_rules.document_profiles(documents(spark, rows))
    assert line_rules.judge_documents(profiles).filter("not kept or removed_words > 0").count() == 0


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    assert near_duplicates.near_duplicates(docs).collect() == []
    assert line_rules.apply_line_rules(docs).collect() == []


@pytest.mark.parametrize("length", [1000, 100_000])
def test_long_chains_become_one_component(spark, length):
    order = random.Random(length).sample(range(length), length)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(length, length + 1), (length + 2, length + 2)], "a long, b long")
    found = near_duplicates.components(links).groupBy("label").agg(F.collect_set("node").alias("nodes")).collect()
    assert sorted(len(r.nodes) for r in found) == [2, length]


def test_successive_versions_of_a_text_are_one_group(spark):
    # Made-up versions, each about 82 percent like the one before.
    words = [f"w{i}" for i in range(2000)]
    rows = [(i, " ".join(words[4 * i:4 * i + 44])) for i in range(400)]
    found = near_duplicates.near_duplicates(documents(spark, [(i, t, "s") for i, t in rows]), shingle_words=5).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == brute_components(rows, 5)
    assert {r.component_id for r in found} == {0}
