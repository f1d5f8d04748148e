"""Per-key state functions for ``applyInPandasWithState``.

Spark's built-in stateful operators filter late rows with the watermark of
the previous micro-batch. When files arrive back to back that lags one file
behind the rule "a row is late when its time is at or below the greatest
time of all earlier files, less the delay". The functions here read the
current watermark (``GroupState.getCurrentWatermarkMs``), which is exactly
that value, and apply the rule themselves. Each call sees one key's rows of
one micro-batch, in Arrow batches, and works on them with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

US_PER_MS = 1000


def _micros(series: pd.Series) -> np.ndarray:
    """Microseconds since the epoch of a pandas datetime column."""
    s = series
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s.astype("datetime64[us]").astype("int64").to_numpy()


def _times_above(frame: pd.DataFrame, floor_us: int) -> np.ndarray:
    """Microseconds of the frame's non-NULL event times above ``floor_us``."""
    t = _micros(frame["event_time"].dropna())
    return t[t > floor_us]


# Rows of one key buffered before they are merged into its sessions.
FOLD_ROWS = 1 << 16


def _fold(
    frames: Iterator[pd.DataFrame],
    merged: tuple[np.ndarray, ...],
    rows_of: Callable[[pd.DataFrame], tuple[np.ndarray, ...]],
    merge: Callable[..., tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    """Merge one key's rows into its sessions as the Arrow chunks arrive.

    ``rows_of`` turns a chunk into parallel arrays (one entry per row) and
    ``merge`` chains parallel arrays into sessions. Chaining by the gap gives
    the same sessions however the rows are grouped first, so rows are
    buffered and merged whenever the buffer holds as many rows as there are
    sessions (at least ``FOLD_ROWS``): memory follows the sessions, not the
    rows, and each row takes part in a logarithmic number of sorts."""
    buffered: list[tuple[np.ndarray, ...]] = []
    held = 0
    for frame in frames:
        if frame.empty:
            continue
        rows = rows_of(frame)
        if len(rows[0]):
            buffered.append(rows)
            held += len(rows[0])
        if held and held >= max(FOLD_ROWS, len(merged[0])):
            merged = merge(*(np.concatenate([m, *(b[i] for b in buffered)]) for i, m in enumerate(merged)))
            buffered, held = [], 0
    if buffered:
        merged = merge(*(np.concatenate([m, *(b[i] for b in buffered)]) for i, m in enumerate(merged)))
    return merged


def _to_timestamps(us: np.ndarray) -> pd.Series:
    return pd.Series(pd.to_datetime(np.asarray(us, dtype="int64"), unit="us"))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, gap_us: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chain intervals into sessions: ordered by start, an interval joins the
    current session when it starts at most ``gap_us`` after the greatest end
    so far, else it opens a new one."""
    if len(starts) == 0:
        return starts, ends, counts
    order = np.lexsort((ends, starts))
    s, e, c = starts[order], ends[order], counts[order]
    reach = np.maximum.accumulate(e)
    opens = np.empty(len(s), dtype=bool)
    opens[0] = True
    opens[1:] = s[1:] - reach[:-1] > gap_us
    idx = np.flatnonzero(opens)
    return np.minimum.reduceat(s, idx), np.maximum.reduceat(e, idx), np.add.reduceat(c, idx)


def gap_session_state(gap_us: int, key_names: list[str]):
    """State function of the gap-session stream.

    The state holds the key's open sessions as parallel arrays of first time,
    last time and count (microseconds). New rows at or below the watermark are
    dropped; the rest are merged with the open sessions, so a row can extend
    a session or bridge two. Sessions whose last event plus the gap is at or
    below the watermark are emitted once and dropped from the state; a timer
    calls the key again when the watermark passes the earliest open end."""

    def fn(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        wm_us = state.getCurrentWatermarkMs() * US_PER_MS
        if state.exists:
            firsts, lasts, counts = state.get
            s = np.asarray(firsts, dtype="int64")
            e = np.asarray(lasts, dtype="int64")
            c = np.asarray(counts, dtype="int64")
        else:
            s = e = c = np.empty(0, dtype="int64")
        if not state.hasTimedOut:

            def rows_of(frame: pd.DataFrame) -> tuple[np.ndarray, ...]:
                t = _times_above(frame, wm_us)
                return t, t, np.ones(len(t), dtype="int64")

            s, e, c = _fold(frames, (s, e, c), rows_of, lambda *a: merge_intervals(*a, gap_us))
        closed = e + gap_us <= wm_us
        if (~closed).any():
            keep = ~closed
            state.update((s[keep].tolist(), e[keep].tolist(), c[keep].tolist()))
            next_close_ms = -((-(int(e[keep].min()) + gap_us)) // US_PER_MS) - 1
            state.setTimeoutTimestamp(max(next_close_ms, state.getCurrentWatermarkMs()))
        elif state.exists:
            state.remove()
        if closed.any():
            out = pd.DataFrame({name: [key[i]] * int(closed.sum()) for i, name in enumerate(key_names)})
            out["first_event_time"] = _to_timestamps(s[closed])
            out["last_event_time"] = _to_timestamps(e[closed])
            out["number_events"] = c[closed]
            yield out

    return fn


def timer_session_state(timeout_ms: int, key_names: list[str]):
    """State function of the timer-session stream.

    The state is one (first, last, count) per key plus its timer. A batch with
    rows above the watermark folds them in by min, max and sum and sets the
    timer to the watermark plus ``timeout_ms``; gaps inside the state never
    split it. When a later batch has no such rows for the key and the
    watermark is past the timer, the state is emitted once and removed."""

    def emit(key: tuple, first: int, last: int, n: int) -> pd.DataFrame:
        out = pd.DataFrame({name: [key[i]] for i, name in enumerate(key_names)})
        out["first_event_time"] = _to_timestamps(np.array([first]))
        out["last_event_time"] = _to_timestamps(np.array([last]))
        out["number_events"] = np.array([n], dtype="int64")
        return out

    def fn(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        wm_ms = state.getCurrentWatermarkMs()
        if state.hasTimedOut:
            first, last, n, _timer = state.get
            state.remove()
            yield emit(key, first, last, n)
            return
        lo = hi = None
        n_new = 0
        for frame in frames:
            if frame.empty:
                continue
            t = _times_above(frame, wm_ms * US_PER_MS)
            if len(t):
                lo = int(t.min()) if lo is None else min(lo, int(t.min()))
                hi = int(t.max()) if hi is None else max(hi, int(t.max()))
                n_new += len(t)
        if n_new == 0:
            if state.exists:
                first, last, n, timer = state.get
                if wm_ms > timer:
                    state.remove()
                    yield emit(key, first, last, n)
            return
        if state.exists:
            first, last, n, _timer = state.get
            first, last, n = min(first, lo), max(last, hi), n + n_new
        else:
            first, last, n = lo, hi, n_new
        timer = wm_ms + timeout_ms
        state.update((first, last, n, timer))
        state.setTimeoutTimestamp(timer)

    return fn


def merge_fragments(
    starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, files: np.ndarray, gap_us: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """:func:`merge_intervals` that also keeps each session's greatest file number."""
    if len(starts) == 0:
        return starts, ends, counts, files
    order = np.lexsort((ends, starts))
    s, e, c, f = starts[order], ends[order], counts[order], files[order]
    reach = np.maximum.accumulate(e)
    opens = np.empty(len(s), dtype=bool)
    opens[0] = True
    opens[1:] = s[1:] - reach[:-1] > gap_us
    idx = np.flatnonzero(opens)
    return (
        np.minimum.reduceat(s, idx),
        np.maximum.reduceat(e, idx),
        np.add.reduceat(c, idx),
        np.maximum.reduceat(f, idx),
    )


def session_fragment_state(gap_us: int, key_names: list[str]):
    """State function of the file-by-file session table.

    A key is a user and a time bucket. Its state is the gap sessions of every
    row seen so far whose time falls in the bucket, as parallel arrays of
    first time, last time, count (microseconds) and greatest file number.
    Every row of a new file is merged in, however old: nothing is late, so a
    row can extend a fragment or join two. The state is the table; the
    function emits one row per touched key with its fragment count."""

    def fn(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            firsts, lasts, counts, files = state.get
            s = np.asarray(firsts, dtype="int64")
            e = np.asarray(lasts, dtype="int64")
            c = np.asarray(counts, dtype="int64")
            f = np.asarray(files, dtype="int64")
        else:
            s = e = c = f = np.empty(0, dtype="int64")

        def rows_of(frame: pd.DataFrame) -> tuple[np.ndarray, ...]:
            rows = frame[frame["event_time"].notna()]
            t = _micros(rows["event_time"])
            fno = rows["file_no"].fillna(-1).astype("int64").to_numpy()
            return t, t, np.ones(len(t), dtype="int64"), fno

        s, e, c, f = _fold(frames, (s, e, c, f), rows_of, lambda *a: merge_fragments(*a, gap_us))
        if len(s) == 0:
            return
        state.update((s.tolist(), e.tolist(), c.tolist(), f.tolist()))
        out = pd.DataFrame({name: [key[i]] for i, name in enumerate(key_names)})
        out["fragments"] = np.array([len(s)], dtype="int64")
        yield out

    return fn
