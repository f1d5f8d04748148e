"""Exact SentencePiece encoding and decoding for merge-type (BPE) models.

The encoding is found without running the merges. A token sequence is the
model's own exactly when each token encodes to itself and each adjacent pair
stays apart when its text is merged again. So the encoder walks through a
word with the longest tokens that an Aho-Corasick automaton finds, checks each
new neighbour pair, and steps back to a shorter token where nothing fits.
A bitfield of positions from which no way leads on keeps that linear.

Texts are cut before each run of spaces, if no piece of the model reaches
across such a place. Each word is encoded once for all texts that are encoded
together, and many words take each step of the walk at the same time.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import ranges, small_batches

SPACE = "▁"
# Verdicts on pairs of tokens that a codec remembers, and words that walk together.
REMEMBERED_PAIRS = 1 << 20
WORDS_AT_ONCE = 1 << 15
# Bytes of text that are encoded, and texts that are decoded, together.
PART_BYTES, PART_ROWS = 8 << 20, 1000
# Characters of a word whose positions fit into one bitfield of 64 bits.
SHORT = 63
# Only models that leave all of this as it is take texts without normalizing them.
_UNCHANGED = " a  \t\n\r\u00a0\u3000ﬁ①Ａé e\u0301 ½™\u00ad\u200b\ufeff\x01  "

# Byte, unknown and control pieces stand as lone surrogates until a text is put together.
_BYTES, _UNKNOWN, _CONTROL = 0xDC00, "\ud800", "\ud801"
_MARKED = re.compile("[\udc00-\udcff]+")
codecs.register_error("one-by-one", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class Automaton:
    """Aho-Corasick automaton that reads words from their end, so that the longest
    token it has just read is the longest one that starts there. Tokens and words are
    sequences of characters, each given as a number below ``n``."""

    def __init__(self, tokens: dict[int, list[int]], n: int):
        self.n, self.longest_token = n, max(map(len, tokens.values()))
        edges: dict[int, int] = {}
        levels: list[list[tuple[int, int, int]]] = [[] for _ in range(self.longest_token)]
        read = {0: -1}
        for token, characters in tokens.items():
            state = 0
            for level, c in zip(levels, reversed(characters)):
                key = state * n + c
                if key not in edges:
                    edges[key] = len(edges) + 1
                    level.append((state, c, edges[key]))
                state = edges[key]
            read[state] = token
        # Where to go on from a state without a fitting edge, and the longest token read in it.
        self.other, self.read = np.zeros(len(edges) + 1, np.int64), np.full(len(edges) + 1, -1)
        other, found = [0] * (len(edges) + 1), [-1] * (len(edges) + 1)
        for level in levels:
            for before, c, state in level:
                behind = other[before]
                while behind and behind * n + c not in edges:
                    behind = other[behind]
                other[state] = edges.get(behind * n + c, 0) if before else 0
                found[state] = read.get(state, found[other[state]])
        self.other, self.read = np.array(other), np.array(found)
        self.keys = np.array(sorted(edges))
        self.states = np.array([edges[key] for key in self.keys.tolist()])

    def longest(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each place in the given words the longest token that starts there."""
        found = np.full(len(text), -1)
        # Long words are read in parts, each with as many more characters as a token can have.
        size = SHORT + 1 - self.longest_token
        parts = -(-lengths // size)
        first = np.repeat(starts, parts) + size * ranges(np.zeros(len(parts), np.int64), parts)
        at = np.minimum(first + SHORT, np.repeat(starts + lengths, parts)) - 1
        state = np.zeros(len(first), np.int64)
        while len(first):
            character, waiting = text[at], np.arange(len(at))
            while len(waiting):
                key = state[waiting] * self.n + character[waiting]
                edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                fits = self.keys[edge] == key
                state[waiting[fits]] = self.states[edge[fits]]
                waiting = waiting[~fits]
                state[waiting] = self.other[state[waiting]]
            own = at < first + size
            found[at[own]] = self.read[state[own]]
            at -= 1
            on = at >= first
            first, at, state = first[on], at[on], state[on]
        return found


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        # The library reads the model and normalizes texts; encoding and decoding are done here.
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.model.get_piece_size()
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[str] = []
        self.unknown = self.model.unk_id()
        self.sizes, self.ranks = np.zeros(n, np.int64), np.full(n + 1, -np.inf)
        for k in range(n):
            piece = self.model.id_to_piece(k)
            if self.model.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                self.surfaces.append(chr(_BYTES + int(piece[3:5], 16)))
            elif self.model.is_control(k) or self.model.is_unknown(k):
                self.surfaces.append(_UNKNOWN if k == self.unknown else _CONTROL)
            else:
                self.surfaces.append(piece.replace(SPACE, " "))
                self.ids[piece] = k
                self.sizes[k], self.ranks[k] = len(piece), self.model.get_score(k)
        self.crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.adds_space = self.model.normalize("a") == f"{SPACE}a"
        self.normalizes = self.model.normalize(_UNCHANGED) != (SPACE * self.adds_space + _UNCHANGED).replace(" ", SPACE)
        # Surfaces as bytes; texts with ids that have none, or with a space as a byte, are put together one by one.
        ascii_bytes = {chr(_BYTES + b) for b in range(0x80) if b != ord(" ")}
        self.special = np.array(["\ud800" <= surface[0] <= "\udcff" and surface not in ascii_bytes for surface in self.surfaces])
        plain = ["" if own else chr(ord(x) - _BYTES) if _MARKED.match(x) else x for x, own in zip(self.surfaces, self.special)]
        self.written = pa.array(plain, pa.string()).cast(pa.binary())
        characters = sorted((" " if p == SPACE else p, k) for p, k in self.ids.items() if len(p) == 1)
        self.characters, self.character_ids = np.array([ord(p) for p, _ in characters]), np.array([k for _, k in characters])
        halves, whole = np.full((n, 2), -1), {}
        for piece, k in self.ids.items():
            last = self._last_merge(piece)
            if last is not None:
                halves[k] = last
                whole[piece] = k
        self.scan = Automaton({k: [self.ids[c] for c in piece] for piece, k in whole.items()}, n)
        # The next shorter token that starts alike.
        self.shorter = np.full(n, -1)
        for piece, k in whole.items():
            self.shorter[k] = next((whole[piece[:m]] for m in range(len(piece) - 1, 0, -1) if piece[:m] in whole), -1)
        # What stands at a token's end and start while it is merged together; -1 (of rank -inf) behind the whole token.
        self.ends, self.starts = (self._edges(halves[:, side]) for side in (1, 0))
        # All pairs of pieces that can merge, and the rank of each merge.
        joins = sorted((self.ids[p[:m]] * n + self.ids[p[m:]], self.ranks[k]) for p, k in self.ids.items() for m in range(1, len(p)) if p[:m] in self.ids and p[m:] in self.ids)
        self.join_keys, self.join_ranks = np.array([key for key, _ in joins] + [n * n]), np.array([rank for _, rank in joins] + [-np.inf])
        self.pairs, self.verdicts = np.full(REMEMBERED_PAIRS, -1), np.zeros(REMEMBERED_PAIRS, bool)

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces whose merge completes the piece, if merging the best-ranked
        pair again and again leads to it (-1 twice for a single character)."""
        parts, last = list(piece), (-1, -1)
        while len(parts) > 1:
            ranks = [self.ranks[self.ids.get(a + b, -1)] for a, b in zip(parts, parts[1:])]
            at = int(np.argmax(ranks)) if len(ranks) > 8 else ranks.index(max(ranks))
            if ranks[at] == -np.inf:
                return None
            if len(parts) == 2:
                last = self.ids[parts[0]], self.ids[parts[1]]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return last

    def _edges(self, inner: np.ndarray) -> np.ndarray:
        """For every token its edge from the first character to the whole token, then -1."""
        levels = [np.arange(len(inner))]
        while (levels[-1] >= 0).any():
            levels.append(np.where(levels[-1] >= 0, inner[levels[-1]], -1))
        outside_in = np.stack(levels, axis=1)
        depth = (outside_in >= 0).sum(axis=1, keepdims=True)
        steps = depth - 1 - np.arange(len(levels))
        return np.where(steps >= 0, np.take_along_axis(outside_in, np.maximum(steps, 0), axis=1), -1).astype(np.int32)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge joins the texts of each two tokens. The merges inside both
        are replayed by rank; one across the border that ranks before them joins."""
        apart, live = np.zeros(len(left), bool), np.arange(len(left))
        i = j = np.zeros(len(left), np.int64)
        while len(live):
            key = self.ends[left, i].astype(np.int64) * len(self.sizes) + self.starts[right, j]
            place = np.searchsorted(self.join_keys, key)
            across = np.where(self.join_keys[place] == key, self.join_ranks[place], -np.inf)
            inner, outer = self.ranks[self.ends[left, i + 1]], self.ranks[self.starts[right, j + 1]]
            joined = (across > inner) & (across >= outer)
            over = ~joined & (inner == -np.inf) & (outer == -np.inf)
            apart[live[over]] = True
            # Of equal ranks the leftmost goes first.
            on, ahead = ~(joined | over), inner >= outer
            live, left, right, i, j = live[on], left[on], right[on], (i + ahead)[on], (j + ~ahead)[on]
        return apart

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_replay`` with a memory: each pair has one slot, which later pairs take over."""
        pairs = left * len(self.sizes) + right
        slots = (pairs * 0x9E3779B1 >> 12) % REMEMBERED_PAIRS
        new = np.flatnonzero(self.pairs[slots] != pairs)
        verdicts = self.verdicts[slots]
        if len(new):
            distinct, places = np.unique(pairs[new], return_inverse=True)
            verdicts[new] = self._replay(distinct // len(self.sizes), distinct % len(self.sizes))[places]
            self.pairs[slots[new]], self.verdicts[slots[new]] = pairs[new], verdicts[new]
        return verdicts

    def _split_short(self, text: np.ndarray, base: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of words of up to ``SHORT`` characters that are all pieces of the
        model: all ids, and how many each word has."""
        longest = np.append(self.scan.longest(text, base, lengths), -1)
        tokens = np.zeros((len(base), SHORT + 1), np.int32)
        n_tokens, at, failed = (np.zeros(len(base), np.int64) for _ in range(3))
        token, live = longest[base], np.arange(len(base))
        while len(live):
            stuck = token[live] < 0
            if stuck.any():
                # Only one compatible way leads to a position, so a failure there is final.
                back = live[stuck]
                failed[back] |= 1 << at[back]
                n_tokens[back] -= 1
                last = tokens[back, n_tokens[back]]
                at[back] -= self.sizes[last]
                token[back] = self.shorter[last]
            on = live[~stuck]
            new, n = token[on], n_tokens[on]
            end = at[on] + self.sizes[new]
            fits = failed[on] >> end & 1 == 0
            pairs = np.flatnonzero(fits & (n > 0))
            fits[pairs] = self._stay_apart(tokens[on[pairs], n[pairs] - 1].astype(np.int64), new[pairs])
            token[on] = np.where(fits, longest[base[on] + end], self.shorter[new])
            taken = on[fits]
            tokens[taken, n[fits]] = new[fits]
            n_tokens[taken] += 1
            at[taken] = end[fits]
            live = live[at[live] < lengths[live]]
        return tokens[np.arange(SHORT + 1) < n_tokens[:, None]], n_tokens

    def _split_long(self, text: np.ndarray) -> list[int]:
        """The same for one word of any length."""
        longest = self.scan.longest(text, np.array([0]), np.array([len(text)])).tolist()
        tokens: list[int] = []
        apart: dict[tuple[int, int], bool] = {}
        failed = bytearray(len(text) + 1)
        at, token = 0, longest[0]
        while True:
            end = at + int(self.sizes[token])
            fits = not failed[end]
            if fits and tokens:
                pair = tokens[-1], token
                if pair not in apart:
                    apart[pair] = bool(self._stay_apart(np.array(pair[:1]), np.array(pair[1:]))[0])
                fits = apart[pair]
            if fits:
                tokens.append(token)
                if end == len(text):
                    return tokens
                at, token = end, longest[end]
                continue
            token = int(self.shorter[token])
            while token < 0:
                failed[at] = 1
                last = tokens.pop()
                at -= int(self.sizes[last])
                token = int(self.shorter[last])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        letters = data.tobytes().decode()
        codes = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.characters, codes), len(self.characters) - 1)
        text = np.where(self.characters[place] == codes, self.character_ids[place], -1)
        # Runs of characters that are pieces, and of others.
        at = np.append(0, np.cumsum(data & 0xC0 != 0x80))[offsets - offsets[0]]
        opens = np.append(True, np.diff(text >= 0))[: len(text)]
        opens[at[:-1]] = True
        starts = np.flatnonzero(opens)
        lengths = np.diff(np.append(starts, len(text)))
        counts, ids = np.zeros(len(starts), np.int64), [np.empty(0, np.int32)]
        short = np.flatnonzero((text[starts] >= 0) & (lengths <= SHORT))
        for k in range(0, len(short), WORDS_AT_ONCE):
            some = short[k : k + WORDS_AT_ONCE]
            low, high = starts[some[0]], starts[some[-1]] + SHORT
            found, counts[some] = self._split_short(text[low:high], starts[some] - low, lengths[some])
            ids.append(found)
        others = np.setdiff1d(np.arange(len(starts)), short)
        for k in others.tolist():
            begin, end = int(starts[k]), int(starts[k] + lengths[k])
            if text[begin] >= 0:
                found = self._split_long(text[begin:end])
            else:
                found = [self.byte_ids[b] for b in letters[begin:end].encode()] if self.byte_ids else [self.unknown]
            ids.append(np.array(found, np.int32))
            counts[k] = len(found)
        order = np.concatenate([short, others])
        first = np.empty(len(starts), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(ids)[ranges(first, counts)], np.diff(np.append(0, np.cumsum(counts))[np.searchsorted(starts, at)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text (null: empty), without begin and end ids."""
        texts = pc.fill_null(texts, "")
        if self.normalizes:
            texts = pa.array([self.model.normalize(t) if t else "" for t in texts.to_pylist()], pa.string())
        elif self.adds_space:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        texts = pc.replace_substring(texts, SPACE, " ")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        cuts = data == ord(" ")
        cuts[1:] &= ~cuts[:-1]
        if self.crossing:
            cuts[:] = False
        cuts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.append(np.flatnonzero(cuts), len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        ids, counts = self._encode_words(words.dictionary)
        first, word = np.cumsum(counts) - counts, words.indices.to_numpy()
        n_ids = counts[word]
        of_text = np.append(0, np.cumsum(n_ids))[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.array(ids[ranges(first[word], n_ids)], pa.int32()))

    def decode_one(self, ids: Iterable[int]) -> str:
        """The text of the ids; each byte that is not part of a UTF-8 character becomes U+FFFD."""
        text = "".join(map(self.surfaces.__getitem__, ids))
        if self.adds_space and text.lstrip(_CONTROL)[:1] == " ":
            text = text.replace(" ", "", 1)
        text = _MARKED.sub(lambda m: bytes(ord(c) - _BYTES for c in m[0]).decode("utf-8", "one-by-one"), text)
        return text.replace(_UNKNOWN, " \u2047 ").replace(_CONTROL, "")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids (null: empty)."""
        ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))).astype(np.int32), ids.flatten())
        offsets, flat = ids.offsets.to_numpy(), ids.values
        surfaces = pa.ListArray.from_arrays(ids.offsets, self.written.take(flat))
        texts = pc.binary_join(surfaces, b"").cast(pa.string())
        if self.adds_space:
            texts = pc.if_else(pc.starts_with(texts, " "), pc.replace_substring(texts, " ", "", max_replacements=1), texts)
        special = np.unique(np.searchsorted(offsets, np.flatnonzero(self.special[flat.to_numpy()]), "right") - 1)
        if len(special):
            mask = np.zeros(len(ids), bool)
            mask[special] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array([self.decode_one(ids[k].values.to_numpy().tolist()) for k in special.tolist()], pa.string()))
        return texts


_codecs: dict[bytes, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """This process's codec for the model, made once."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


def piece_functions(spark: SparkSession, model_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """``encode`` (text to ids) and ``decode`` (ids to text) as column functions.

    The driver reads ``model_file`` and hands its bytes to the tasks. A null
    text has no ids, and null or no ids make an empty text.
    """
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        parts = [codec.encode(part.column(0)) for part in small_batches([pa.record_batch([texts], ["text"])], 0, PART_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        parts = [codec.decode(ids[k : k + PART_ROWS]) for k in range(0, len(ids), PART_ROWS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encode, decode
