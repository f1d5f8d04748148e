"""Secrets in texts: known forms, and strings that a tokenizer finds hard to write.

Assignments, access keys and long hexadecimal strings are found by their form.
Other secrets show by token efficiency: words that people write fill a few tokens
of a vocabulary made from text, while random characters need a token for every one
or two of them. Long strings of letters and digits with few characters a token are
thus secrets, unless they are numbers, digests or identifiers of a known form.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.alignment import SPLIT_PATTERN
from eventide.llm.columns import small_batches

# Kind, pattern, the group whose length counts, and its least length.
FORMS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
RANDOM = "random"
KINDS = [kind for kind, *_ in FORMS] + [RANDOM]
_STRINGS = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9][A-Za-z0-9+/_-]{18,}[A-Za-z0-9]={0,2}(?![A-Za-z0-9+/_=-])")
# Numbers, words without digits, digests (bare or with their algorithm), UUIDs and names that begin with a date.
_HARMLESS = re.compile(
    r"[0-9+/_=-]+|[A-Za-z+/_=-]+|(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|(?:md5|sha1|sha224|sha256|sha384|sha512)[-_/].+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9]{4}-[0-9]{2}-[0-9]{2}.*")
# Random letters and digits have about 1.3 characters a token and seldom 1.8, words 2.5 or more.
LEAST_EFFICIENCY = 1.8


def scan_secrets(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row: kind, start and end (code points, end
    exclusive) of each secret, by start and then in the order of ``KINDS``.

    Spans of one form don't overlap, those of several forms can. ``random`` spans
    are found by their token efficiency and lie outside all others. ``ranks_file``
    has a base64 token and its id on each line. A null or empty text has no spans,
    and repeated rows are treated each by itself.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {base64.b64decode(token): int(k) for token, k in map(bytes.split, ranks.value.splitlines())}
        vocabulary = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})

        def spans(text: str) -> list[tuple[int, int, int]]:
            found = [(m.start(), k, m.end()) for k, (_, form, group, least) in enumerate(FORMS) for m in form.finditer(text) if len(m[group]) >= least]
            for m in _STRINGS.finditer(text):
                if _HARMLESS.fullmatch(m[0]) or any(start < m.end() and m.start() < end for start, _, end in found):
                    continue
                if len(m[0]) < LEAST_EFFICIENCY * len(vocabulary.encode_ordinary(m[0])):
                    found.append((m.start(), len(FORMS), m.end()))
            return sorted(found)

        for batch in small_batches(batches, 1):
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, span_type)], ["id", "spans"])

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>")
