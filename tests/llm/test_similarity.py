"""Near-duplicate groups against every pair compared one by one."""

import random
import re

import numpy as np
import pyarrow as pa

from eventide.llm.components import connected_components
from eventide.llm.mixing import mix_documents
from eventide.llm.shingles import set_digest, shingle_sets
from eventide.llm.similarity import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, _row_hash string, n int"


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[ \t-\r]+", lower) if w]
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_groups(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def corpus():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(4000)]
    line = " ".join(rng.choice(words) for _ in range(30))
    base = [rng.choice(words) for _ in range(150)]
    rows = []
    for _ in range(45):  # near copies of one text, some too far from it but near to others
        copy = base.copy()
        for at in rng.sample(range(150), rng.randint(0, 5)):
            copy[at] = rng.choice(words)
        rows.append(" ".join(copy))
    rows += [line + " " + " ".join(rng.choice(words) for _ in range(rng.randint(2, 60))) for _ in range(40)]
    rows += [rows[0]] * 4 + [None, "", " \n ", "One", "one", "a b c d", "A  b\tc D", "a b c", "É é É é É", "é é é é é", "x " * 3000]
    return list(enumerate(rows)) + [(5, rows[5]), (None, rows[7]), (None, "alone here")]


def test_groups_match_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in near_duplicate_groups(docs).collect()), key=str)
    want = brute_groups(rows)
    # A row without words has no group but its own id.
    assert got == want


def test_one_row_of_each_group_stays(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, source string, n int")
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    groups = brute_groups(rows)
    assert len(kept) == len({c for _, n, c in groups if n}) + sum(n == 0 for _, n, _ in groups)
    assert {i for i, t in kept if shingles(t) and i is not None} <= {c for _, _, c in groups}


def test_columns_of_any_name_stay(spark):
    names = ["row", "row_hash", "repeated", "place", "_row_hash", "_repeated", "_place", "words", "copies", "cut", "draw", "_row", "_words", "_plan", "size"]
    rows = [(k, text, "s", *(f"{name}{k}" for name in names)) for k, text in enumerate(["a b c d e f", "A b c d e f", "", None, "other words"])]
    docs = spark.createDataFrame([*rows, rows[4]], f"doc_id long, text string, source string, {', '.join(f'{name} string' for name in names)}")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3], rows[4]]
    mixed = mix_documents(docs, (1,), total_share=2.0)
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted([*rows, rows[4]] * 2, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []
    assert drop_near_duplicates(docs).collect() == []


def test_shingle_sets_do_not_depend_on_neighbours():
    texts = ["a b c d e f", "", None, "A B C D E F", " a b c d e f ", "f e d c b a"]
    together = list(shingle_sets(pa.array(texts)))
    apart = [next(shingle_sets(pa.array([t], pa.string()))) for t in texts]
    assert all(np.array_equal(a, b) for a, b in zip(together, apart))
    assert [len(s) for s in together] == [2, 0, 0, 2, 2, 2]
    assert set_digest(together[0]) == set_digest(together[3]) == set_digest(together[4]) != set_digest(together[5])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 1 for k in range(1, 61)} | {100: 100, 101: 100}
