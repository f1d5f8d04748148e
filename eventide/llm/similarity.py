"""Near-duplicate groups: a Jaccard join over word shingles, kept as groups.

Two texts link when their shingle sets reach the similarity in ``percent``.
The join never compares all pairs:

1. Texts with equal sets form one class; only classes are compared.
2. Shingles that many classes hold are counted over all texts and come last in
   the first token order, so that passages found everywhere lead nowhere.
3. A class is posted under its first ``n - ceil(n * percent / 100) + 1``
   tokens of that order. Linked classes must meet under one of them, and the
   first token they share must leave enough tokens behind it in both.
4. Classes that meet are first compared with two hubs per token only: the one
   with the smallest id, and the one that holds the fewest tokens of its own,
   which in a group of copies is the text they were made from. What
   links there is merged into components, and just the pairs that still lie
   in different components are compared afterwards. A large group of near
   copies thus costs rows in proportion to its members.
5. Before sets are intersected, a pair must also share a token among the first
   ones of two further token orders.

The filters are exact: no pair that reaches the similarity is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shingles import mix, set_digest, shingle_sets
from eventide.runtime import fresh_folder

# Classes that share a token before it counts as common.
COMMON_AFTER = 16
# Common tokens that are told to every task; the most frequent ones, if more.
MAX_COMMON = 1_000_000
# Tokens gathered in one task or one group at a time.
TOKENS_AT_ONCE = 2_000_000
# Rows up to which the list of wanted documents is broadcast.
MAX_BROADCAST_ROWS = 1_000_000
# Comparisons with one class that a single task makes.
PARTNERS_PER_TASK = 512
FURTHER_ORDERS = (11, 12)
MEETING = ", ".join(f"{c} long" for c in "token class_id n left least least_n least_left central central_n central_left".split())


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _small(df: DataFrame) -> DataFrame:
    """The stored table with a broadcast hint, if it is small enough for one."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prefix_length(n: int, percent: int) -> int:
    return n - (n * percent + 99) // 100 + 1


def _may_link(n: str, left: str, other_n: str, other_left: str, percent: int) -> Column:
    """Whether two sets of ``n`` and ``other_n`` tokens can reach the similarity,
    if the first token they share has ``left`` and ``other_left`` tokens from it on."""
    return F.least(left, other_left) * (100 + percent) >= (F.col(n) + F.col(other_n)) * percent


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """``(id, row_hash, class_id, n)`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_digest(s), len(s)) for s in shingle_sets(batch.column(2), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c for c, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())],
                names=["id", "row_hash", "class_id", "n"],
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, row_hash long, class_id long, n long")


def _new_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set that this task has not met before."""
    met: set[int] = set()
    for batch in batches:
        for tokens in shingle_sets(batch.column(0), width):
            if len(tokens) and (digest := set_digest(tokens)) not in met:
                met.add(digest)
                yield digest, tokens


def _dealt(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges of the sorted keys that share their first bits."""
    cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    for k in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
        yield k, slice(int(cuts[k]), int(cuts[k + 1]))


def _common_tokens(docs: DataFrame, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 32 + ``bits`` bits of the most frequent tokens, and how frequent each is (log 2)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(pending: list[np.ndarray]) -> pa.RecordBatch:
            tokens = np.sort(np.concatenate(pending))
            short = (tokens >> np.uint64(32 - bits)).astype(np.uint32)
            parts = [(k, short[at].tobytes()) for k, at in _dealt(tokens, bits)]
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([x for _, x in parts], pa.binary())], names=["bucket", "tokens"])

        pending, held = [], 0
        for _, tokens in _new_sets(batches, width):
            pending.append(tokens)
            held += len(tokens)
            if held >= TOKENS_AT_ONCE:
                yield flush(pending)
                pending, held = [], 0
        if pending:
            yield flush(pending)

    def frequent(table: pa.Table) -> pa.Table:
        short, counts = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["tokens"]]), return_counts=True)
        often = counts > COMMON_AFTER
        token = (np.uint64(table["bucket"][0].as_py()) << np.uint64(32)) | short[often].astype(np.uint64)
        return pa.table({"token": token.view(np.int64), "level": np.log2(counts[often]).astype(np.int32)})

    found = _stored(docs.select("text").mapInArrow(count, "bucket int, tokens binary").groupBy("bucket").applyInArrow(frequent, "token long, level int"), "common")
    total, least = 0, 0
    for level, rows in sorted(found.groupBy("level").count().collect(), reverse=True):
        total += rows
        if total > MAX_COMMON:
            least = level + 1
            break
    rows = found.where(F.col("level") >= least).toArrow()
    token, level = rows["token"].to_numpy().view(np.uint64), rows["level"].to_numpy()
    order = np.argsort(token)
    return token[order], level[order].astype(np.uint8)


def _first_tokens(tokens: np.ndarray, size: int, common: np.ndarray, level: np.ndarray, bits: int) -> np.ndarray:
    """The first tokens, in order, of the order that puts common ones last."""
    spread = mix(tokens, 10)
    if len(common):
        short = tokens >> np.uint64(32 - bits)
        at = np.minimum(np.searchsorted(common, short), len(common) - 1)
        hit = common[at] == short
        if hit.any():
            return spread[np.lexsort((spread, np.where(hit, level[at], 0)))[:size]]
    return np.sort(np.partition(spread, size - 1)[:size])


def _meetings(docs: DataFrame, width: int, percent: int, bits: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The classes posted under each token that has two or more, and the token's
    hubs ``least`` and ``central``. ``left`` counts a class's tokens from this one on."""
    told = docs.sparkSession.sparkContext.broadcast(common)
    kind = np.dtype([("token", "u8"), ("class", "i8"), ("n", "u4"), ("left", "u4")])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(pending: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
            sizes = [len(x) for x, _, _ in pending]
            row = np.empty(sum(sizes), dtype=kind)
            row["token"] = np.concatenate([x for x, _, _ in pending])
            row["class"] = np.repeat(np.array([c for _, c, _ in pending], np.int64), sizes)
            row["n"] = np.repeat(np.array([n for _, _, n in pending], np.uint32), sizes)
            row["left"] = row["n"] - np.concatenate([np.arange(k, dtype=np.uint32) for k in sizes])
            row = row[np.argsort(row["token"])]
            parts = [(k, row[at].tobytes()) for k, at in _dealt(row["token"], bits)]
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([x for _, x in parts], pa.binary())], names=["bucket", "rows"])

        pending, held = [], 0
        for digest, tokens in _new_sets(batches, width):
            first = _first_tokens(tokens, prefix_length(len(tokens), percent), *told.value, bits)
            pending.append((first, digest, len(tokens)))
            held += len(first)
            if held >= TOKENS_AT_ONCE // 2:
                yield flush(pending)
                pending, held = [], 0
        if pending:
            yield flush(pending)

    def meet(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table["rows"]])
        token = np.sort(rows["token"])
        rows = rows[np.isin(rows["token"], token[1:][token[1:] == token[:-1]])]
        rows = rows[np.lexsort((rows["class"], rows["token"]))]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows["token"][1:] != rows["token"][:-1]) | (rows["class"][1:] != rows["class"][:-1])
        rows = rows[new]
        starts = np.flatnonzero(np.concatenate(([True], rows["token"][1:] != rows["token"][:-1]))) if len(rows) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(rows)))
        first = np.repeat(starts, sizes)
        many = np.repeat(sizes, sizes) > 1
        central = np.repeat(np.lexsort((rows["n"] - rows["left"], rows["token"]))[starts], sizes)
        hubs = {f"{hub}{name}": rows[column][at][many].astype(np.int64) for hub, at in (("least", first), ("central", central)) for name, column in (("", "class"), ("_n", "n"), ("_left", "left"))}
        return pa.table({
            "token": rows["token"][many].view(np.int64), "class_id": rows["class"][many], "n": rows["n"][many].astype(np.int64),
            "left": rows["left"][many].astype(np.int64), **hubs,
        })

    posted = docs.select("text").mapInArrow(post, "bucket int, rows binary")
    return _stored(posted.groupBy("bucket").applyInArrow(meet, MEETING), "meetings")


def _verified(docs: DataFrame, members: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose sets reach the similarity."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, heads = [], [], []
            for tokens in shingle_sets(batch.column(0), width):
                size = prefix_length(len(tokens), percent)
                ids.append(set_digest(tokens))
                sets.append(tokens.tobytes())
                heads.append([np.sort(np.partition(mix(tokens, k), size - 1)[:size]).tobytes() for k in FURTHER_ORDERS])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary()), pa.array(heads, pa.list_(pa.binary()))], names=["class_id", "tokens", "heads"])

    def common(a: np.ndarray, b: np.ndarray) -> int:
        at = np.searchsorted(a, b)
        at[at == len(a)] = 0
        return int(np.count_nonzero(a[at] == b))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, centre_id, centre_heads = np.empty(0, np.uint64), None, []
        for batch in batches:
            a, b = [], []
            for hub, own, tokens, heads in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                values = np.frombuffer(tokens.as_buffer(), np.uint64)
                firsts = [np.frombuffer(x.as_buffer(), np.uint64) for x in heads]
                if own is None:
                    centre, centre_id, centre_heads = values, hub, firsts
                elif centre_id == hub and all(common(x, y) for x, y in zip(centre_heads, firsts)):
                    both = common(centre, values)
                    if 100 * both >= percent * (len(centre) + len(values) - both):
                        a.append(own)
                        b.append(hub)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    load = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS_PER_TASK).alias("parts"))
    pairs = pairs.join(load, "b").withColumn("part", F.pmod(F.xxhash64("a"), "parts"))
    partners = pairs.select(F.col("a").alias("class_id"), F.col("b").alias("hub"), "part", F.col("a").alias("own"))
    hubs = load.select(F.col("b").alias("class_id"), F.col("b").alias("hub"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("own"))
    roles = _stored(partners.unionByName(hubs), "comparisons")
    wanted = _stored(roles.select("class_id").distinct().join(members, "class_id").select("row_hash").distinct(), "wanted")
    sets = docs.join(_small(wanted), "row_hash").select("text").mapInArrow(describe, "class_id long, tokens binary, heads array<binary>")
    rows = sets.join(_small(roles), "class_id").select("hub", "own", "tokens", "heads", "part")
    compared = rows.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("own").asc_nulls_first())
    return compared.mapInArrow(compare, "a long, b long")


def _across(meetings: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The pairs that meet, lie in different components and have not been compared."""
    held = meetings.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    by_part = held.groupBy("token", "component").agg(F.count("*").alias("rows"))
    main = by_part.groupBy("token").agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1").drop("parts")
    held = _stored(held.join(main, "token"), "open-meetings")
    few = held.where("component <> main").select("token", F.col("class_id").alias("b"), F.col("n").alias("b_n"), F.col("left").alias("b_left"), F.col("component").alias("b_component"))
    near = _may_link("n", "left", "b_n", "b_left", percent) & (F.col("component") != F.col("b_component"))
    once = (F.col("component") == F.col("main")) | (F.col("class_id") > F.col("b"))
    untried = ~F.col("class_id").isin(F.col("least"), F.col("central")) & ~F.col("b").isin(F.col("least"), F.col("central"))
    return held.join(few, "token").where(near & once & untried).select(F.col("class_id").alias("a"), "b").distinct()


def near_duplicate_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``(id, row_hash, n, component)`` of every row; see ``near_duplicate_groups``.

    ``row_hash`` is ``xxhash64(id, text)``, by which callers find the row again.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_hash"), F.col(text_col).alias("text"))
    rows = _stored(_summaries(docs, width), "shingle-sets")
    # One row stands for each class in comparisons.
    members = rows.where("n > 0").groupBy("class_id").agg(F.min("row_hash").alias("row_hash"))
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = max(6, (total // TOKENS_AT_ONCE).bit_length())
    meetings = _meetings(docs, width, percent, bits, _common_tokens(docs, width, bits))
    hubs = [meetings.where((F.col("class_id") != F.col(hub)) & _may_link("n", "left", f"{hub}_n", f"{hub}_left", percent)).select(F.col("class_id").alias("a"), F.col(hub).alias("b")) for hub in ("least", "central")]
    stars = hubs[0].unionByName(hubs[1]).distinct()
    links = _stored(_verified(docs, members, stars, width, percent), "links")
    components = connected_components(links)
    rest = _stored(_across(meetings, components, percent), "pairs")
    if not rest.isEmpty():
        more = _stored(_verified(docs, members, rest, width, percent), "links")
        components = connected_components(links.unionByName(more))
    firsts = rows.where("n > 0").groupBy("class_id").agg(F.min("id").alias("first"))
    named = firsts.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(least, "component").select("class_id", "component_id")
    return rows.join(named, "class_id", "left").select("id", "row_hash", "n", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    Rows link when 100 * intersection >= ``percent`` * union of their shingle
    sets; the component is the smallest id that links reach. A null or blank
    text has an empty set and stands alone, repeated rows share a component,
    and null ids are never the smallest while a group has another id.
    """
    rows = near_duplicate_rows(docs, id_col, text_col, width, percent)
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the
    smallest id, and every row whose text has no words. All columns stay."""
    rows = near_duplicate_rows(docs, id_col, text_col, width, percent)
    best = rows.where("n > 0").groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_hash")).alias("best"))
    chosen = best.select(F.col("best.row_hash").alias("row_hash")).unionByName(rows.where("n = 0").select("row_hash").distinct())
    # Exact repetitions of a chosen row share its hash: all but one of them go.
    repeated = rows.where("n > 0").groupBy("row_hash").agg(F.count("*").alias("copies"))
    chosen = _stored(chosen.join(repeated, "row_hash", "left").select("row_hash", (F.coalesce("copies", F.lit(1)) > 1).alias("repeated")), "chosen")
    # The columns of docs stay in a struct, so none of them can clash with those used here.
    kept = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("row_hash")).join(_small(chosen), "row_hash")
    order = Window.partitionBy("row_hash").orderBy(F.lit(0))
    once = kept.where("repeated").withColumn("place", F.row_number().over(order)).where("place = 1")
    return kept.where("NOT repeated").select("row.*").unionByName(once.select("row.*"))
