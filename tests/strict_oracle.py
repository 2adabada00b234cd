"""A plain-Python strict decoder used only to test the Spark decoder row by row.

It parses with the standard library's JSON decoder (first complete value,
repeated names keep the last, number tokens keep their source text) and
applies the same validation rules one message at a time.
"""

from __future__ import annotations

import json

from sluice.schemas import STRICT_ENVELOPE, Node

_WS = " \t\n\r"


class Num(str):
    """A JSON number token, kept as its source text."""


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=dict, parse_float=Num, parse_int=Num,
                            parse_constant=_no_constants, strict=True)


def parse_first(text: str):
    s = text.lstrip(_WS)
    if not s:
        raise ValueError("empty")
    value, _ = _DECODER.raw_decode(s)
    return value


def _int_value(v, bits: int):
    lo, hi = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    if v is None:
        return None, False
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, True
    if isinstance(v, Num):
        try:
            f = int(v) if all(c not in v for c in ".eE") else int(float(v)) if abs(float(v)) < 1e300 else None
        except (ValueError, OverflowError):
            return None, True
        if f is None or not lo <= f <= hi:
            return None, True
        return f, False
    v = v.strip("".join(map(chr, range(33))))
    if v == "":
        return None, False
    t = v[1:] if v[0] in "+-" else v
    if t.isdigit() and t.isascii():
        n = int(v)
        return (n, False) if lo <= n <= hi else (None, True)
    return None, True


def _str_value(v):
    if v is None:
        return None, False
    if isinstance(v, (dict, list)):
        return None, True
    if isinstance(v, bool):
        return ("true" if v else "false"), False
    return str(v), False


def decode(text: str | None):
    """(code, trace, record dict) for one message."""
    if text is None:
        return "NULL_VALUE", [], None
    try:
        doc = parse_first(text)
    except ValueError:
        return "MALFORMED_JSON", [], None
    if doc is None:
        return "MISSING_REQUIRED", ["$.data"], None
    if not isinstance(doc, dict):
        return "TYPE_MISMATCH", ["$"], None
    unknown, mismatch, rec, flags = [], [], {}, {}

    def walk(obj, node: Node, path: str):
        for k in obj:
            if k not in {c.name for c in node.children}:
                unknown.append(f"{path}.{k}")
        for c in node.children:
            p = f"{path}.{c.name}"
            v = obj.get(c.name)
            if c.kind == "object":
                key = "has_header" if c.name == "ChangeEventHeader" else f"has_{c.name.lower()}"
                if isinstance(v, dict):
                    flags[key] = True
                    walk(v, c, p)
                else:
                    flags[key] = False
                    if v is not None:
                        mismatch.append(p)
                    _null_children(c)
            elif c.kind in ("int", "long"):
                val, bad = _int_value(v, 32 if c.kind == "int" else 64)
                rec[c.name] = val
                if bad:
                    mismatch.append(p)
            elif c.kind == "string":
                val, bad = _str_value(v)
                rec[c.name] = val
                if bad:
                    mismatch.append(p)
            else:
                if v is None:
                    rec[c.name] = None
                elif not isinstance(v, list):
                    rec[c.name] = None
                    mismatch.append(p)
                else:
                    out = []
                    for i, e in enumerate(v):
                        val, bad = _str_value(e)
                        if bad:
                            mismatch.append(f"{p}[{i}]")
                        out.append(val)
                    rec[c.name] = out

    def _null_children(node: Node):
        for c in node.children:
            if c.kind == "object":
                key = "has_header" if c.name == "ChangeEventHeader" else f"has_{c.name.lower()}"
                flags[key] = False
                _null_children(c)
            else:
                rec[c.name] = None

    walk(doc, STRICT_ENVELOPE, "$")
    if unknown:
        return "UNKNOWN_FIELD", sorted(unknown), None
    if mismatch:
        return "TYPE_MISMATCH", sorted(mismatch), None
    if doc.get("data") is None:
        return "MISSING_REQUIRED", ["$.data"], None
    rec.update(flags)
    return None, None, rec


def decode_lenient(text: str | None):
    """Lenient record for standard-JSON text, or None when the message is dropped.

    Undeclared names (the change-event header included) are ignored; a known
    field of the wrong kind drops the message; replayId takes integers and
    digit strings only, and is 0 when event is present without one.
    """
    if text is None:
        return None
    try:
        doc = parse_first(text)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
        return None
    data = doc["data"]
    rec = {}
    for name, v in (("schema", data.get("schema")), ("channel", doc.get("channel"))):
        val, bad = _str_value(v)
        if bad:
            return None
        rec[name] = val
    payload = data.get("payload")
    if payload is not None and not isinstance(payload, dict):
        return None
    for n in PAYLOAD_NAMES:
        val, bad = _str_value((payload or {}).get(n))
        if bad:
            return None
        rec[n] = val
    event = data.get("event")
    if event is not None and not isinstance(event, dict):
        return None
    rid = None
    if isinstance(event, dict):
        v = event.get("replayId")
        if v is None:
            rid = 0
        elif isinstance(v, bool) or isinstance(v, (dict, list)):
            return None
        elif isinstance(v, Num):
            if any(c in v for c in ".eE"):
                return None
            rid = int(v)
        else:
            t = v[1:] if v.startswith("-") else v
            if not (t.isdigit() and t.isascii()):
                return None
            rid = int(v)
        if not -(1 << 31) <= rid < (1 << 31):
            return None
    rec["replayId"] = rid
    rec["has_payload"] = isinstance(payload, dict)
    rec["has_event"] = isinstance(event, dict)
    return rec


PAYLOAD_NAMES = [c.name for c in STRICT_ENVELOPE.child("data").child("payload").children if c.kind == "string"]
