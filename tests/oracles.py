"""Plain-Python versions of selected queries, used as brute-force references in tests."""

import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow.parquet as pq

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\Z")


def load(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pandas()


def iso(text):
    """Event time of ISO-8601 text as a naive UTC datetime, or None."""
    if text is None or not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def naive(ts):
    if ts is None or pd.isna(ts):
        return None
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def admit(requests, opening):
    """Sequential admission per product."""
    reqs = requests.drop_duplicates("request_id").copy()
    reqs["requested_at"] = reqs["requested_at"].map(naive)
    stock = dict(zip(opening["product_id"], opening["opening"]))
    out = {}
    for pid, grp in reqs.sort_values(["requested_at", "request_id"]).groupby("product_id", sort=False):
        level = int(stock.get(pid, 0))
        for r in grp.itertuples():
            q = r.requested_quantity
            before = level
            if pd.isna(q) or q < 1:
                status, qty = "invalid", 0
            elif q > level:
                status, qty = "failed", 0
            else:
                status, qty = "completed", int(q)
                level -= int(q)
            out[r.request_id] = (pid, status, qty, before, level)
    return out


def latest_version(df, key):
    """One row per non-null key: greatest loaded_at, then id, then the other columns as text."""
    rest = [c for c in df.columns if c not in (key, "loaded_at", "id")]
    rows = {}
    counts = df[key].value_counts().to_dict()
    for r in df[df[key].notna()].to_dict("records"):
        sort_key = (naive(r["loaded_at"]), r["id"] if r["id"] is not None else "",
                    *[(0, "") if r[c] is None or (not isinstance(r[c], str) and pd.isna(r[c])) else (1, str(r[c])) for c in rest])
        cur = rows.get(r[key])
        if cur is None or sort_key > cur[0]:
            rows[r[key]] = (sort_key, r)
    return {k: (v[1], counts[k]) for k, v in rows.items()}


def movement_order(r):
    return (r["event_time"], naive(r["loaded_at"]), r["inventory_id"] is not None, r["inventory_id"] or "", r["id"] or "")
