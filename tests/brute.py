"""Plain-Python statements of what some jobs return, for small inputs.

They are deliberately simple: loops over rows read with pyarrow, following
the job descriptions literally. Tests compare them with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

from pyspark.ml.feature import StopWordsRemover


@cache
def stop_words() -> frozenset[str]:
    """MLlib's own list; it needs a running session."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))
REQUIRED = ("review_id", "user_id", "business_id", "text")


def read_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str, size: int) -> int:
    return murmur3_32(term.encode("utf-8")) % size


def words(text: str) -> list[str]:
    cleaned = re.sub(r"[,.!?:;]", "", text).strip(" ").lower()
    return [w for w in re.split(r"[ \t\n\x0b\f\r]+", cleaned) if w and w not in stop_words()]


def terms(text: str) -> list[str]:
    w = words(text)
    return w + [f"{a} {b}" for a, b in zip(w, w[1:])]


def hashed_counts(text: str, size: int) -> list[float]:
    out = [0.0] * size
    for t in terms(text):
        out[bucket(t, size)] += 1.0
    return out


def parse_time(value: str | None) -> dt.datetime | None:
    if value is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", value):
                return dt.datetime.strptime(value, fmt)
        except ValueError:
            continue
    return None


def decode_message(value: bytes | None) -> dict | None:
    """The JSON object of a message value, or None when it is not one."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def reject_reason(value: bytes | None) -> str | None:
    obj = decode_message(value)
    if obj is None:
        return "malformed"
    for field in REQUIRED:
        if obj.get(field) is None:
            return f"missing_{field}"
    return None


def star_number(v) -> float | None:
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        x = float(str(v).strip())
    except ValueError:
        return None
    return None if math.isnan(x) else x


def valid_messages(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        if reject_reason(r["value"]) is None:
            obj = decode_message(r["value"])
            out.append({**r, "obj": obj, "review_id": as_text(obj["review_id"]),
                        "user_id": as_text(obj["user_id"]),
                        "business_id": as_text(obj["business_id"]),
                        "date": parse_time(as_text(obj.get("date")))})
    return out


def winners(rows: list[dict]) -> dict:
    """Per (user_id, business_id): the row with the greatest (date, review_id), of equal ones the last."""
    best: dict = {}
    for r in rows:
        key = (r["user_id"], r["business_id"])
        rank = (r["date"] is not None, r["date"] or dt.datetime.min, r["review_id"])
        if key not in best or rank >= best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def components(vertices: set[str], edges: list[tuple[str, str]]) -> dict[str, str]:
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if rb < ra:
                ra, rb = rb, ra
            parent[rb] = ra
    return {v: find(v) for v in vertices}


def review_winners_from_rows(reviews: list[dict], messages: list[dict]) -> dict:
    """Surviving review per (user, business) over review rows and valid messages."""
    rows = []
    for r in reviews:
        if r["user_id"] is None or r["business_id"] is None or r["text"] is None:
            continue
        rows.append({"review_id": r["review_id"], "user_id": r["user_id"],
                     "business_id": r["business_id"], "date": parse_time(r["date"]),
                     "text": r["text"], "stars": star_number(r["stars"]),
                     "useful": whole_number(r["useful"])})
    for m in sorted(valid_messages(messages), key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        obj = m["obj"]
        rows.append({"review_id": m["review_id"], "user_id": m["user_id"],
                     "business_id": m["business_id"], "date": m["date"],
                     "text": as_text(obj["text"]), "stars": star_number(obj.get("stars")),
                     "useful": whole_number(obj.get("useful"))})
    return winners(rows)


def whole_number(v) -> int | None:
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    text = str(v).strip()
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else None


def label_of(stars: float | None) -> float | None:
    if stars in (4.0, 5.0):
        return 1.0
    if stars in (1.0, 2.0):
        return 0.0
    return None


def scorecard(rows: list[dict], k: int = 5, label=None) -> dict:
    """business_id -> (score, positive_count, review_count, top5positive, top5negative).

    ``label`` gives the label of a row, by default that of its stars.
    """
    by_business: dict = {}
    for r in rows:
        lab = label(r) if label else label_of(r["stars"])
        if lab is not None:
            by_business.setdefault(r["business_id"], []).append((lab, r["useful"], r["text"]))
    out = {}
    for b, items in by_business.items():
        pos = sum(1 for lab, _, _ in items if lab == 1.0)
        tops = []
        for polarity in (1.0, 0.0):
            same = [(u, t) for lab, u, t in items if lab == polarity]
            chosen = set()
            for u, t in same:
                greater = sum(1 for u2, _ in same
                              if (u is None and u2 is not None) or (u is not None and u2 is not None and u2 > u))
                if greater + 1 <= k:
                    chosen.add(t)
            tops.append(sorted(chosen) or None)
        out[b] = (round(pos / len(items), 6), pos, len(items), tops[0], tops[1])
    return out
