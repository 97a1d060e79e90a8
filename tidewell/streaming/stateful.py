"""Per-key state functions for ``applyInPandasWithState``.

They only use pandas and the standard library. The module registers itself
to be pickled by value, so executors run these functions without having the
package installed.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def colour_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per user: keep the current colour and the position of the line that set
    it; emit -1 for the old colour and +1 for the new on each change. Lines
    older than the current choice change nothing, so copies and replays are
    harmless."""
    if state.exists:
        colour, ts, part, off = state.get
        current = (ts, part, off)
    else:
        colour, current = None, None
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["ts", "part", "off"])
    out_colour, out_delta = [], []
    for r in rows.itertuples(index=False):
        pos = (int(r.ts), int(r.part), int(r.off))
        if current is not None and pos <= current:
            continue
        if r.colour != colour:
            if colour is not None:
                out_colour.append(colour)
                out_delta.append(-1)
            out_colour.append(r.colour)
            out_delta.append(1)
        colour, current = r.colour, pos
    if current is not None:
        state.update((colour, current[0], current[1], current[2]))
    yield pd.DataFrame({"colour": out_colour, "delta": pd.Series(out_delta, dtype="int32")})


def enrich_purchases(retention_ms: int | None):
    """State function for the as-of enrichment of one user's purchases.

    State keeps the user's profile versions and the purchases already seen,
    each with its position ``(time, side, partition, offset)`` (profiles are
    side 0, so they come first on equal times). Every purchase meets the
    latest version before it. When a version arrives after purchases it
    precedes, those purchases are emitted again with a higher revision; a read
    keeps the highest revision per purchase, so the result does not depend on
    how the two logs are cut into batches.

    With ``retention_ms``, purchases and versions older than the watermark
    less that margin are settled and dropped from state (keeping the latest
    such version), which bounds the state on an endless stream.
    """
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (user,) = key
        versions, purchases = {}, {}
        if state.exists:
            versions = {tuple(v[0]): v[1:] for v in json.loads(state.get[0])}
            purchases = {tuple(p[0]): p[1:] for p in json.loads(state.get[1])}
        for b in batches:
            for r in b.itertuples(index=False):
                pos = (int(r.ts), int(r.side), int(r.part), int(r.off))
                payload = None if r.payload is None or (isinstance(r.payload, float) and pd.isna(r.payload)) \
                    else r.payload
                if r.side == 0:
                    versions.setdefault(pos, [payload])
                else:
                    purchases.setdefault(pos, [payload, None, -1])
        ordered = sorted(versions)
        out = []
        i, current = 0, None
        for pos in sorted(purchases):
            while i < len(ordered) and ordered[i] < pos:
                current = ordered[i]
                i += 1
            payload, matched_pos, revision = purchases[pos]
            match = list(current) if current is not None else None
            if revision >= 0 and match == matched_pos:
                continue
            info = versions[current][0] if current is not None else None
            purchases[pos] = [payload, match, revision + 1]
            text = f"Purchase :{payload}" + (f"UserInfo : [{info}]" if info is not None else "UserInfo : null")
            out.append((pos[2], pos[3], user, payload, info is not None, info, text, revision + 1))
        wm = state.getCurrentWatermarkMs() if retention_ms is not None else 0
        if retention_ms is not None and wm > 0:
            horizon = wm - retention_ms
            purchases = {p: v for p, v in purchases.items() if p[0] >= horizon}
            older = [v for v in ordered if v[0] < horizon]
            keep = set(ordered[len(older):]) | ({older[-1]} if older else set())
            versions = {v: versions[v] for v in keep}
        state.update((json.dumps([[list(k)] + v for k, v in versions.items()]),
                      json.dumps([[list(k)] + v for k, v in purchases.items()])))
        yield pd.DataFrame(out, columns=["log_partition", "log_offset", "user_name", "purchase", "matched",
                                         "user_info", "enriched", "revision"])
    return fn
