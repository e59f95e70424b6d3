"""Plain-Python models of the jobs, used as brute-force references."""

from __future__ import annotations

import json
import math
import re

WORD_SEP = re.compile(r"[^A-Za-z0-9_]+")
INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def split_trimmed(text: str, pattern: str) -> list[str]:
    """Split that drops trailing empty strings, keeping [''] for ''."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(text: str, mode: str) -> list[str]:
    if mode == "lower":
        return [t for t in WORD_SEP.split(text.lower()) if t != ""]
    if mode == "keep_case":
        return split_trimmed(text, WORD_SEP.pattern)
    return split_trimmed(text, ",")


def strict_long(s):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def strict_int(s):
    v = strict_long(s)
    return v if v is not None and -(2 ** 31) <= v < 2 ** 31 else None


def parse_order_line(line: str, item: bool):
    """(fields, reason) for one feed line."""
    if line == "":
        return None, "empty"
    f = split_trimmed(line, ",")
    if len(f) < 3:
        return None, "short"
    if strict_long(f[0]) is None:
        return None, "bad_id"
    if item:
        if not DEC_RE.match(f[2]):
            return None, "bad_price"
        return (strict_long(f[0]), f[1], float(f[2].strip())), None
    return (strict_long(f[0]), f[1], f[2]), None


def keep_with_ttl(rows, ttl):
    """rows: list of dicts with visit_id, arrival_ms and tie columns (already sorted)."""
    last = {}
    kept = []
    for r in rows:
        k, a = r["visit_id"], r["arrival_ms"]
        if k not in last or a >= last[k] + ttl:
            last[k] = a
            kept.append(r)
    return kept


def pair_once(events):
    """events: list of (key, side, payload) in arrival order; side 0 left, 1 right."""
    waiting = {}
    out = []
    for key, side, payload in events:
        w = waiting.get(key)
        if w is not None and w[0] != side:
            left, right = (payload, w[1]) if side == 0 else (w[1], payload)
            out.append((key, left, right))
            del waiting[key]
        else:
            waiting[key] = (side, payload)
    return out


def json_fits(value, fields):
    """Decode a message with a fixed schema; None when undecodable."""
    if value is None:
        return None
    s = value.strip()
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        obj = json.loads(value, object_pairs_hook=_no_dupes)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            out[name] = None
            continue
        if kind == "string":
            if not isinstance(v, str):
                return None
        elif kind in ("int", "bigint"):
            if isinstance(v, bool) or not isinstance(v, int):
                return None
            bits = 31 if kind == "int" else 63
            if not -(2 ** bits) <= v < 2 ** bits:
                return None
        elif kind == "map<string,double>":
            if not isinstance(v, dict):
                return None
            for x in v.values():
                if x is not None and (isinstance(x, bool) or not isinstance(x, (int, float))):
                    return None
            v = {k: (None if x is None else float(x)) for k, x in v.items()}
        elif kind == "map<string,string>":
            if not isinstance(v, dict) or any(x is not None and not isinstance(x, str) for x in v.values()):
                return None
        out[name] = v
    return out


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def isclose(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))
