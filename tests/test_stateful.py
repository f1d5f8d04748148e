"""State functions fold a key's rows chunk by chunk; the sessions must equal
one merge over all rows at once."""

import numpy as np
import pandas as pd

from eventide.streaming import stateful


def _chunks(times_us, files, sizes):
    out, at = [], 0
    for n in sizes:
        part = times_us[at:at + n]
        out.append(
            pd.DataFrame(
                {
                    "event_time": pd.to_datetime(pd.Series(part, dtype="float64"), unit="us"),
                    "file_no": pd.Series(files[at:at + n], dtype="float64"),
                }
            )
        )
        at += n
    return out


def test_fold_equals_single_merge(monkeypatch):
    monkeypatch.setattr(stateful, "FOLD_ROWS", 3)
    rng = np.random.default_rng(7)
    gap = 5_000_000
    # times on a coarse grid so ties and gaps of exactly 5 s are common
    times = rng.integers(0, 400, size=300).astype("float64") * 1_250_000
    times[rng.integers(0, 300, size=15)] = np.nan
    files = rng.integers(0, 9, size=300).astype("float64")
    sizes = [0, 1, 7, 50, 2, 100, 40, 100]
    empty = np.empty(0, dtype="int64")

    def rows_of(frame):
        rows = frame[frame["event_time"].notna()]
        t = stateful._micros(rows["event_time"])
        return t, t, np.ones(len(t), dtype="int64"), rows["file_no"].astype("int64").to_numpy()

    folded = stateful._fold(
        iter(_chunks(times, files, sizes)),
        (empty, empty, empty, empty),
        rows_of,
        lambda *a: stateful.merge_fragments(*a, gap),
    )
    keep = ~np.isnan(times)
    t = times[keep].astype("int64")
    whole = stateful.merge_fragments(t, t, np.ones(len(t), dtype="int64"), files[keep].astype("int64"), gap)
    for a, b in zip(folded, whole):
        assert a.tolist() == b.tolist()
    assert int(folded[2].sum()) == int(keep.sum())
