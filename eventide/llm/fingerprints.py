"""Merkle fingerprints of texts: equal roots mean equal texts, and comparing
two trees shows which sections and paragraphs an edit touched.

A paragraph ends at a line break; its leaves are short runs of characters that
also end with a sentence, and the first ones are shorter still, so that a few
words compare in parts. Where leaves end never depends on what follows them. A section ends after a paragraph whose hash says so,
so an inserted paragraph changes its own section only. The fingerprint is text:

    <root, 32 hex digits>:<section>;<section>...
    section   = <hash, 8 hex digits>,<paragraph>,<paragraph>...
    paragraph = four characters for each leaf

A null text counts as empty. Its tree has one section with one empty paragraph.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LEAF = re.compile(r"[^.!?]{1,12}[.!?]* ?|[.!?]+ ?")
_FIRST_LEAF = re.compile(r".{1,4}", re.DOTALL)
# So many characters of each paragraph are cut into the shorter first leaves.
FIRST_CHARS = 12
# One paragraph in so many ends a section.
PARAGRAPHS_PER_SECTION = 4


def merkle_fingerprint(text: str | None) -> str:
    sections, paragraphs, hashes = [], [], []
    tops = xxhash.xxh3_128()

    def close() -> None:
        own = xxhash.xxh3_128(b"".join(hashes)).digest()
        tops.update(own)
        sections.append(",".join([own[:4].hex(), *paragraphs]))
        paragraphs.clear()
        hashes.clear()

    for line in (text or "").split("\n"):
        parts = _FIRST_LEAF.findall(line[:FIRST_CHARS]) + _LEAF.findall(line[FIRST_CHARS:])
        leaves = [xxhash.xxh32_digest(x)[:3] for x in parts]
        # The text itself is hashed: short leaf codes alone could hide an edit.
        own = xxhash.xxh3_128_digest(line)
        paragraphs.append(b64encode(b"".join(leaves)).decode())
        hashes.append(own)
        if own[0] % PARAGRAPHS_PER_SECTION == 0:
            close()
    if paragraphs:
        close()
    return f"{tops.hexdigest()}:{';'.join(sections)}"


def _sections(fingerprint: str) -> list[list[str]]:
    return [s.split(",") for s in fingerprint.partition(":")[2].split(";")]


def changed_paragraphs(old: str, new: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``new`` that ``old`` lacks. Only
    sections whose hash ``old`` lacks are opened."""
    if old.partition(":")[0] == new.partition(":")[0]:
        return []
    before = _sections(old)
    known, held = {s[0] for s in before}, {p for s in before for p in s[1:]}
    changed, at = [], 0
    for section in _sections(new):
        if section[0] not in known:
            changed += [at + k for k, p in enumerate(section[1:]) if p not in held]
        at += len(section) - 1
    return changed


def fingerprint_likeness(a: str, b: str) -> float:
    """Shared leaves as a share of both texts' leaves: 1 for equal roots."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    leaves = []
    for fingerprint in (a, b):
        joined = "".join(p for s in _sections(fingerprint) for p in s[1:])
        leaves.append(Counter([joined[k : k + 4] for k in range(0, len(joined), 4)]))
    total = leaves[0].total() + leaves[1].total()
    return 2 * (leaves[0] & leaves[1]).total() / total if total else 0.0


@F.pandas_udf(T.ArrayType(T.StringType()))
def fingerprints(*texts: pd.Series) -> pd.Series:
    """The fingerprints of several text columns; equal texts are hashed once a batch."""
    known: dict[str | None, str] = {}

    def one(text: str | None) -> str:
        if text not in known:
            known[text] = merkle_fingerprint(text)
        return known[text]

    return pd.Series([[one(t) for t in row] for row in zip(*texts)])


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``fingerprint_likeness`` of two fingerprint columns."""
    return pd.Series([fingerprint_likeness(x, y) for x, y in zip(a, b)], dtype=float)
