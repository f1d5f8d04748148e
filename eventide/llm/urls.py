"""URL filters: host and path rules, and a learned verdict where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path. It is fitted on a small table of labelled URLs; by default on those that
the rules decide, so that it extends the rules to hosts they do not name.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import ascii_lower

GRAMS = (3, 4, 5)
FEATURE_BITS = 18
# Labelled URLs that the model is fitted on, at most: those that hash lowest.
TRAINING_ROWS = 4000


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, a slash and the start of a path; it also fits the host's subdomains."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


def matching_rule(host: Column, path: Column, rules: Iterable[UrlRule], field: str) -> Column:
    """The ``field`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        found = F.when(rule.fits(host, path), F.lit(getattr(rule, field))).otherwise(found)
    return found


def _slots(host: str, path: str) -> np.ndarray:
    marked = f"^{host}{path}$".encode("utf-8", "replace")
    grams = {marked[k : k + n] for n in GRAMS for k in range(max(len(marked) - n + 1, 0))}
    return np.array([crc32(g) >> (32 - FEATURE_BITS) for g in sorted(grams)], dtype=np.int64)


@dataclass
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_probability(self, host: str, path: str) -> float:
        slots = _slots(host, path)
        score = self.bias + self.weights[slots].sum() / np.sqrt(max(len(slots), 1))
        return float(1 / (1 + np.exp(-np.clip(score, -35, 35))))


def fit_url_model(urls: Iterable[tuple[str, str]], blocked: Iterable[bool], steps: int = 150) -> UrlModel:
    """Fit to ``(host, path)`` pairs; without any, everything is allowed."""
    features = [_slots(h, p) for h, p in urls]
    truth = np.array(list(blocked), dtype=float)
    weights, spread = np.zeros(1 << FEATURE_BITS), np.full(1 << FEATURE_BITS, 1e-6)
    if not features:
        return UrlModel(weights, -1.0)
    sizes = np.array([len(f) for f in features])
    slots, row = np.concatenate(features), np.repeat(np.arange(len(features)), sizes)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))
    bias = float(np.log((truth.mean() + 1e-3) / (1 - truth.mean() + 1e-3)))
    for _ in range(steps):
        score = bias + np.bincount(row, weights[slots], minlength=len(features)) * scale
        error = 1 / (1 + np.exp(-np.clip(score, -35, 35))) - truth
        step = np.bincount(slots, (error * scale)[row], minlength=len(weights)) + 1e-3 * weights
        spread += step**2
        weights -= 0.3 * step / np.sqrt(spread)
        bias -= 0.5 * float(error.mean())
    return UrlModel(weights, bias)


def judge_urls(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict, block_probability)`` for each row.

    ``labelled`` has ``host``, ``path`` and ``verdict``; if it is missing, URLs
    that the rules decide take its place. A null URL, or one without ``://``,
    has an empty host and path and gets the model's verdict for those.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumns({f"_{f}": matching_rule(F.col("host"), F.col("path"), rules, f) for f in ("pattern", "verdict")})
    known = rows.select("host", "path", F.col("_verdict").alias("verdict")) if labelled is None else labelled.select("host", "path", "verdict")
    known = known.where("verdict IS NOT NULL AND host IS NOT NULL AND path IS NOT NULL").distinct()
    known = known.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(TRAINING_ROWS).toPandas()
    model = fit_url_model(list(zip(known["host"], known["path"])), known["verdict"] == "block")
    told = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def block_probability(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([told.value.block_probability(h, p) for h, p in zip(hosts, paths)], dtype=float)

    judged = rows.withColumn("block_probability", block_probability("host", "path"))
    learned = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("_id").alias(id_col), "host", "path", F.col("_pattern").alias("rule"), F.coalesce("_verdict", learned).alias("verdict"), "block_probability")
