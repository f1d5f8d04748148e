"""Source mixing, vector search and token files."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.mixing import mix_documents, mixed_sizes, source_targets, word_count
from eventide.llm.neighbours import nearest_neighbours
from eventide.llm.token_files import document_token_counts


def brute_targets(sizes, weights, total_share=1.5, most=2.0):
    """Clamp what is above its cap, share the rest by weight, until nothing is above."""
    left, open_, target = total_share * sum(sizes), set(range(len(sizes))), {}
    while open_:
        level = left / sum(weights[k] for k in open_)
        above = {k for k in open_ if level * weights[k] >= most * sizes[k]}
        for k in above or open_:
            target[k] = most * sizes[k] if above else level * weights[k]
        left -= sum(target[k] for k in above)
        open_ -= above or open_
    return [target[k] for k in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[10, 2000, 30, 500], [100], [0, 5, 5], [7, 7, 7, 7, 7, 7, 7000], [0, 0]])
def test_targets_match_repeated_clamping(spark, sizes):
    names = [f"s{k}" for k in range(len(sizes) - 1)] + [None]
    rows = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long"), (3, 1, 2), 1.5, 2.0).collect()
    found = {r.source: r.target for r in rows}
    assert [found[n] for n in names] == pytest.approx(brute_targets(sizes, [(3, 1, 2)[k % 3] for k in range(len(sizes))]))


def test_mix_takes_what_the_targets_say(spark):
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(["w\u00e9"] * int(rng.integers(0, 60))), ["b", "a", None, "É"][int(k**0.5) % 4], "x") for k in range(300)]
    rows += [(1, rows[1][1], "a", "x")] * 3 + [(None, None, "a", "x"), (None, " \t", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    taken = mixed_sizes(docs, (3, 1, 2)).collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in taken)
    by_source = {r.source: [0, r.target] for r in taken}
    for r in taken:
        by_source[r.source][0] += r.taken
    assert all(abs(got - want) <= 5 for got, want in by_source.values())
    assert sorted(map(str, taken)) == sorted(map(str, mixed_sizes(docs.repartition(3), (3, 1, 2)).collect()))
    mixed = mix_documents(docs, (3, 1, 2))
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    assert words == {s: got for s, (got, _) in by_source.items()}


def test_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_sizes(docs, (3, 1, 2)).collect() == [] and mix_documents(docs, (3, 1, 2)).collect() == []


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((900, 24)).round(3)
    points[300:330] = points[0]
    rows = [(k, p.tolist(), 0.5) for k, p in enumerate(points)]
    rows += [(2000, None, 0.0), (2100, [0.0] * 24, 0.0), (2200, [float("nan")] * 24, 0.0), (2300, [None] * 24, 0.0), (2400, [], 0.0), (2500, [1.0, 2.0], 0.0), (None, points[1].tolist(), 0.0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found: dict = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 900, 100):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        want = sorted((d, k) for k, d in enumerate(distance.tolist()) if k != q)[:10]
        assert found[q] == sorted(found[q]) and len(found[q]) == 10
        assert all(distance[k] == pytest.approx(d, abs=1e-12) for d, k in found[q])
        hits += len({k for _, k in want} & {k for _, k in found[q]})
    assert set(found) == set(range(0, 900, 100)) and hits >= 0.9 * 90


@pytest.mark.parametrize("block_bytes", [6, 64, 1 << 20])
def test_token_counts_across_blocks(spark, scratch, block_bytes):
    documents = [[], [5] * 40, [1, 2], [], [], [7] * 3, [9, 512]]
    flat = np.array([t for d in documents for t in [*d, 0]] + [4, 4], "<u2")
    with open(f"{scratch}/a.bin", "wb") as file:
        file.write(flat.tobytes())
    open(f"{scratch}/empty.bin", "wb").close()
    rows = document_token_counts(spark, scratch, 0, block_bytes=block_bytes).orderBy("document").collect()
    firsts = np.cumsum([0, *(len(d) + 1 for d in documents)]).tolist()
    assert [(r.document, r.first_token, r.n_tokens, r.closed) for r in rows] == [(k, firsts[k], len(d), True) for k, d in enumerate(documents)] + [(7, firsts[7], 2, False)]


def test_token_counts_of_a_file_above_2_gb(spark, scratch):
    tokens = 2**30 + 5
    with open(f"{scratch}/a b%20.bin", "wb") as file:  # sparse: holds zeros up to its last tokens
        file.truncate(2 * tokens)
        file.seek(2 * tokens - 8)
        file.write(np.array([3, 7, 3, 7], "<u2").tobytes())
    rows = document_token_counts(spark, scratch, 3, block_bytes=1 << 24).orderBy("document").collect()
    assert [(r.first_token, r.n_tokens, r.closed) for r in rows] == [(0, tokens - 4, True), (tokens - 3, 1, True), (tokens - 1, 1, False)]


def test_token_counts_by_a_given_opener(spark, scratch):
    with open(f"{scratch}/a.bin", "wb") as file:
        file.write(bytes(10))
    rows = document_token_counts(spark, scratch, 1, open_file=lambda path: io.BytesIO(b"\5\0\1\0\6\0")).orderBy("document").collect()
    assert [(r.n_tokens, r.closed) for r in rows] == [(1, True), (1, False)]
