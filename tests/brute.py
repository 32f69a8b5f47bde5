"""Plain-Python implementations used to check the Spark jobs.

They follow the written rules record by record on small inputs, with no
Spark involved, so a disagreement points at the Spark plan.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

import numpy as np

STRING_FIELDS = ["host", "plugin", "plugin_instance", "type", "type_instance"]
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def _is_number(x) -> bool:
    return isinstance(x, (int, Decimal, float)) and not isinstance(x, bool)


def _trunc(x) -> int | None:
    if isinstance(x, float) and not math.isfinite(x):
        return None
    v = int(x)  # truncates toward zero for int, Decimal and float
    return v if INT64_MIN <= v <= INT64_MAX else None


def decode_object(obj) -> dict | None:
    """One metric object to a record dict, or None when invalid."""
    if not isinstance(obj, dict):
        return None
    vals = obj.get("values")
    if not isinstance(vals, list) or not vals or not _is_number(vals[0]):
        return None
    value = _trunc(vals[0])
    if value is None:
        return None
    for name in ("dstypes", "dsnames"):
        arr = obj.get(name)
        if not isinstance(arr, list) or not arr or not isinstance(arr[0], str):
            return None
    t, iv = obj.get("time"), obj.get("interval")
    if not _is_number(t) or not _is_number(iv):
        return None
    secs = _trunc(t)
    if secs is None:
        return None
    if any(not isinstance(obj.get(n), str) for n in STRING_FIELDS):
        return None
    rec = {
        "value": value,
        "dstype": obj["dstypes"][0],
        "dsname": obj["dsnames"][0],
        "time_ms": secs * 1000,
        "interval": float(iv),
    }
    rec.update({n: obj[n] for n in STRING_FIELDS})
    return rec


def parse_payload(payload: bytes | None):
    if payload is None or len(payload) == 0:
        return None
    try:
        text = payload.decode("utf-8")
        return json.loads(text, parse_float=Decimal)
    except (UnicodeDecodeError, ValueError):
        return None


def decode_payload(payload: bytes | None) -> dict | None:
    doc = parse_payload(payload)
    if isinstance(doc, list):
        return decode_object(doc[0]) if doc else None
    return decode_object(doc)


def decode_table(rows) -> dict[int, dict]:
    """rows: iterable of (partition, offset, value) -> {seq: record} of valid records."""
    out = {}
    for partition, offset, value in rows:
        rec = decode_payload(value)
        if rec is not None:
            out[offset * 65536 + partition] = rec
    return out


# Controller, one host at a time, in plain float32 arithmetic.
T_DEFAULT, Q_DEFAULT, B = 135199723520, 64424509440, 536870912


def controller_step(mem_free, total=T_DEFAULT, gain=0.5, target=0.95):
    """(pressure, delta, k) of one acting window."""
    f = np.float32
    used = f(total - mem_free)
    util = f(used / f(total))
    delta = int(f(f(f(f(gain) * used) * f(util - f(target))) / f(target)))
    k = (-delta) // B + 1
    return bool(util >= f(target)), delta, k


def set_point(total=T_DEFAULT, target=0.95) -> int:
    f = np.float32
    return int(f(f(f(1.0) - f(target)) * f(total)))


def run_host(windows, quota=Q_DEFAULT, total=T_DEFAULT, start=None, gain=0.5, target=0.95,
             deadband=1073741824):
    """windows: list of (window_start, mem_free, disk_used) in order -> signals and final size."""
    s = quota if start is None else start
    r = set_point(total, target)
    signals, trace = [], []
    for w, free, used in windows:
        if free is None or used is None or free == -1 or used == -1:
            continue
        if abs(free - r) < deadband:
            continue
        pressure, _, k = controller_step(free, total, gain, target)
        n = min(quota, max(0, s + k * B))
        trace.append((w, s, n))
        if n != s:
            s = n
            signals.append((w, n, quota - n + (quota - used if pressure else 0)))
    return signals, trace, s
