"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the bytes of a text into tokens. Offsets where a token of
each ends cut the text into groups, the smallest stretches that both can take
apart on their own. They are found by divide and conquer: in every interval the
shared end nearest to the middle is looked up by bisection, then both halves are
treated alike, and an interval without such an end is a group. All intervals of
one level are handled together, as arrays.

Tokens that end together are linked. How often two ids are linked in the whole
corpus tells which id of one vocabulary best stands for an id of the other.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.columns import ranges, small_batches
from eventide.runtime import fresh_folder

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A link is kept as one number: the first id times this, plus the second.
LINK_BASE = 1 << 32
# Rows whose links are looked up together.
ROWS_AT_ONCE = 1000
_WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*")


def shared_ends(first: np.ndarray, second: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places in ``first`` whose offsets stand in ``second`` too.

    Both hold increasing offsets with the same last one. ``starts`` are places in
    ``first`` where texts begin; the last offset of each text is known to be shared.
    """
    ends = np.append(starts[1:], len(first))
    found = [ends - 1]
    low, high, reach = starts, ends - 1, np.ones(len(starts), np.int64)
    while True:
        # What is left of each interval: its own last end is shared already.
        open_ = low < high
        low, high, reach = low[open_], high[open_], reach[open_]
        if not len(low):
            return np.sort(np.concatenate(found))
        middle = (low + high) // 2
        left, right = np.maximum(low, middle - reach + 1), np.minimum(high, middle + reach)
        sizes = right - left
        places = ranges(left, sizes)
        shared = second[np.searchsorted(second, first[places])] == first[places]
        # The nearest shared end: twice its distance, plus one on the left side.
        away = places - np.repeat(middle, sizes)
        away = np.where(shared, 2 * np.abs(away) + (away < 0), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(away, np.cumsum(sizes) - sizes)
        hit = nearest < np.iinfo(np.int64).max
        cut = middle + np.where(nearest & 1, -(nearest >> 1), nearest >> 1)
        found.append(cut[hit])
        wider = ~hit & (sizes < high - low)
        low, high, reach = (np.concatenate(x) for x in (
            (low[hit], cut[hit] + 1, low[wider]), (cut[hit], high[hit], high[wider]), (np.ones(2 * hit.sum(), np.int64), 4 * reach[wider])))


class TokenAligner:
    """Encodes texts with a byte-level and a piece tokenizer and aligns the tokens.

    ``ranks`` are the bytes of a file with a base64 token and its id on each line,
    ``model`` those of a SentencePiece model. No token of either reaches from a word
    into a space behind it, so each word with the space before it is encoded by
    itself, and once for all texts that are aligned together.
    """

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(token): int(k) for token, k in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(k).replace("▁", " ") for k in range(self.second.get_piece_size())]
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.encode() for k, p in enumerate(pieces)]
        if any(re.search(r"\S ", p) for p in pieces):
            raise ValueError("a piece of the model goes on behind a space")
        sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        sizes[list(tokens.values())] = [len(token) for token in tokens]
        self.sizes = sizes, np.array([len(p) for p in self.piece_bytes])
        # Each id as text with what follows it: a comma inside a group, a bar behind
        # the group's first part and a semicolon behind its second.
        self.written = np.array([f"{k}{end}" for n, last in zip(map(len, self.sizes), "|;") for end in (",", last) for k in range(n)], object)

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a text with a space in front, or none where the
        pieces don't give the text back byte by byte."""
        ids = self.second.encode(text[1:])  # which adds the space
        if b"".join(map(self.piece_bytes.__getitem__, ids)) != text.encode():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return self.first.encode_to_numpy(text).astype(np.int64), np.array(ids, np.int64)

    def align(self, texts: list[str | None], by_word: bool = True) -> tuple[np.ndarray, np.ndarray, list[str], pa.ListArray]:
        """Per text both numbers of tokens, its groups as text and its links."""
        parts = [[] if not t else _WORDS.findall(f" {t}") if by_word and "▁" not in t and not t[-1].isspace() else [f" {t}"] for t in texts]
        words = dict.fromkeys(chain.from_iterable(parts))
        alone = [w for w in words if not by_word or "▁" in w or w[-1].isspace()]
        joined = [w for w in words if w not in set(alone)] if alone else list(words)
        # The libraries take short texts best.
        encoded = [self._encode("".join(joined[k : k + 500])) for k in range(0, len(joined), 500)]
        if not all(len(ids) for ids, _ in encoded):
            return self.align(texts, by_word=False)
        others = [self._encode(w) for w in alone]
        units = joined + [w for w, (ids, _) in zip(alone, others) if len(ids)]
        words.update(zip(units, range(len(units))))
        a, b = (np.concatenate([np.empty(0, np.int64), *(e[side] for e in encoded + others)]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.cumsum([len(w.encode()) for w in units], dtype=np.int64)
        a_stops, b_stops = (np.append(0, np.searchsorted(e, ends) + 1) for e in (a_ends, b_ends))
        a_cuts = shared_ends(a_ends, b_ends, a_stops[:-1])
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        links, stops = a[a_cuts] * LINK_BASE + b[b_cuts], np.searchsorted(a_cuts, a_stops)
        written = self._write_groups(a, b, a_cuts, b_cuts).tolist()
        groups = ["".join(written[x:y]) for x, y in pairwise((a_stops + b_stops).tolist())]
        # Put the texts together again from their words; those without tokens have no number.
        found = [[k for w in part if (k := words[w]) is not None] for part in parts]
        of_text = np.cumsum([0, *map(len, found)])
        word = np.fromiter(chain.from_iterable(found), np.int64, of_text[-1])
        n_links = np.diff(stops)[word]
        of_links = np.append(0, np.cumsum(n_links))[of_text]
        n_a, n_b = (np.diff(np.append(0, np.cumsum(np.diff(s)[word]))[of_text]) for s in (a_stops, b_stops))
        texts_of_groups = ["".join([groups[k] for k in ks])[:-1] for ks in found]
        return n_a, n_b, texts_of_groups, pa.ListArray.from_arrays(pa.array(of_links, pa.int32()), pa.array(links[ranges(stops[word], n_links)]))

    def _write_groups(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
        """All ids as text, group by group: a token stands behind the other side's
        tokens of earlier groups, and one of the second side also behind its own group's."""
        a_group = np.repeat(np.arange(len(a_cuts)), np.diff(a_cuts, prepend=-1))
        b_group = np.repeat(np.arange(len(b_cuts)), np.diff(b_cuts, prepend=-1))
        a_codes, b_codes = a.copy(), b + 2 * len(self.sizes[0])
        a_codes[a_cuts] += len(self.sizes[0])
        b_codes[b_cuts] += len(self.sizes[1])
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.append(0, b_cuts + 1)[a_group]] = a_codes
        codes[np.arange(len(b)) + a_cuts[b_group] + 1] = b_codes
        return self.written[codes]


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, groups, links)`` for every row.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2``, ``links`` has one
    number per group, see ``LINK_BASE``. A null or empty text, or one that the
    pieces don't give back byte by byte, has no tokens, groups or links.
    """
    spark = docs.sparkSession
    files = []
    for path in (ranks_file, model_file):
        with open(path, "rb") as file:
            files.append(file.read())
    files = spark.sparkContext.broadcast(tuple(files))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*files.value)
        for batch in small_batches(batches, 1, 4 << 20):
            n_a, n_b, groups, links = aligner.align(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()), links], ["id", "n_a", "n_b", "groups", "links"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, count, best)``: how often the corpus has each link, and whether no
    other link of the same second id is more frequent.

    Of two tokens that end together one is the end of the other, so there are at
    most as many links as both vocabularies have bytes, however large the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("link") % LINK_BASE))
    return counts.withColumn("best", F.col("count") == highest)


def score_links(aligned: DataFrame) -> DataFrame:
    """Adds ``n_links``, ``n_best`` (links that are the most frequent ones of their
    second id, ties included) and ``count_sum`` (over the counts of all links) to
    rows with ``links``, which it drops. Rows without links get zeros, and repeated
    rows stay apart."""
    spark = aligned.sparkSession
    path = fresh_folder(spark, "aligned-tokens")
    aligned.write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(aligned.schema).parquet(path)
    # The table is small by its nature, see link_counts, so every task can have all of it.
    counts = link_counts(aligned).toArrow().sort_by("link")
    told = spark.sparkContext.broadcast(tuple(counts[c].to_numpy() for c in ("link", "count", "best")))
    own = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = told.value
        for batch in batches:
            for k in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                links = part.column(len(own))
                n_links = pc.fill_null(pc.list_value_length(links), 0).to_numpy().astype(np.int64)
                place, ends = np.searchsorted(known, links.flatten().to_numpy()), np.append(0, np.cumsum(n_links))
                n_best, count_sum = (np.diff(np.append(0, np.cumsum(x[place], dtype=np.int64))[ends]) for x in (best, count))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, (n_links, n_best, count_sum))], [*own, "n_links", "n_best", "count_sum"])

    result = StructType([aligned.schema[c] for c in own] + [StructField(c, LongType()) for c in ("n_links", "n_best", "count_sum")])
    return aligned.select(*own, "links").mapInArrow(run, result)
