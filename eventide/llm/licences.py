"""Licence notices in texts: exact phrases, and short notices with small errors.

Base phrases are found word by word. Notices are found by fuzzy search: a
notice with at most k errors, cut into k + 1 pieces, holds one piece unchanged,
so exact searches for the pieces give every candidate. Around each candidate
the regex library verifies the notice under its error bound and gives the span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    errors: int

    @cached_property
    def pieces(self) -> list[tuple[int, str]]:
        cuts = [round(k * len(self.text) / (self.errors + 1)) for k in range(self.errors + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(f"(?b)(?:{regex.escape(self.text)}){{e<={self.errors}}}")

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, errors)`` of the notice in a lower-case text."""
        windows = []
        for at, piece in self.pieces:
            place = text.find(piece)
            while place >= 0:
                windows.append((max(place - at - self.errors, 0), place - at + len(self.text) + self.errors))
                place = text.find(piece, place + 1)
        joined: list[list[int]] = []
        for a, b in sorted(windows):
            if joined and a <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], b)
            else:
                joined.append([a, b])
        # The best match of a window comes first, then those before and after it.
        found = []
        while joined:
            a, b = joined.pop()
            if min(b, len(text)) - a >= len(self.text) - self.errors and (m := self.pattern.search(text, a, min(b, len(text)))):
                found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
                joined += [[a, m.start()], [m.end(), b]]
        return sorted(found)


NOTICES = [
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("apache", "licensed under the apache license", 3),
    Notice("gpl", "gnu general public license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc", "licensed under cc by", 2),
    Notice("cc", "creative commons attribution", 3),
]

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
_WORD, _GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"


def _phrase_pattern(phrase: str) -> re.Pattern:
    return re.compile(rb"(?<!" + _WORD + rb")" + _GAP.join(w.encode() for w in phrase.split()) + rb"(?!" + _WORD + rb")")


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None, notices: list[Notice] | None = None) -> DataFrame:
    """One row per document: ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (word numbers of the first and last such
    place, else null), ``base_labels``, ``labels``, ``score`` and ``notices``.

    ``score`` is 1 with a base phrase, else the best notice's share of correct
    characters, or 0. ``notices`` lists label, start, end (code points) and
    errors of each fuzzy match. A null text counts as empty.
    """
    phrases = BASE_PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = [(_phrase_pattern(p), p.split()[0].encode(), label) for p, label in phrases.items()]
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                data = (text or "").encode("utf-8", "surrogatepass").lower()
                word = _WORD_BYTE[np.frombuffer(data, np.uint8)]
                starts = word.copy()
                starts[1:] &= ~word[:-1]
                found = [(m.start(), label) for pattern, first, label in exact if first in data for m in pattern.finditer(data)]
                places = np.cumsum(starts)[[at for at, _ in found]] - 1 if found else []
                lower = data.decode("utf-8", "surrogatepass")
                spans = [(n, *s) for n in notices if any(p in lower for _, p in n.pieces) for s in n.spans(lower)]
                base = {label for _, label in found}
                rows.append({
                    "n_words": int(np.count_nonzero(starts)), "n_base": len(found),
                    "first_word": int(min(places)) if found else None, "last_word": int(max(places)) if found else None,
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {n.label for n, *_ in spans})),
                    "score": 1.0 if found else max((1 - e / len(n.text) for n, _, _, e in spans), default=0.0),
                    "notices": [{"label": n.label, "start": a, "end": b, "errors": e} for n, a, b, e in spans],
                })
            table = pa.Table.from_pylist(rows, schema=pa.schema(schema))
            yield from table.add_column(0, "id", [batch.column(0)]).combine_chunks().to_batches()

    note = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32())])
    schema = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(note))]
    kind = docs.schema[id_col].dataType.simpleString()
    ddl = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, notices array<struct<label:string,start:long,end:long,errors:int>>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, ddl).withColumnRenamed("id", id_col)
