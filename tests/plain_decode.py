"""A plain-Python statement of message decoding, for comparison with the Spark job."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

FRAMED = ("items", "filtered-items", "orders", "client-search")


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("duplicate key")
    return dict(pairs)


def _bad_constant(name):
    raise ValueError(name)


def _is(kind, v):
    if kind == "string":
        return isinstance(v, str)
    if kind == "boolean":
        return isinstance(v, bool)
    if kind == "null":
        return v is None
    if kind == "object":
        return isinstance(v, dict)
    if kind == "array":
        return isinstance(v, list)
    if kind == "integer":
        return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())
    if kind == "number":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    return True


def _ok(node, v):
    kinds = node.get("type")
    if kinds is None:
        return True
    kinds = [kinds] if isinstance(kinds, str) else kinds
    return any(_is(k, v) for k in kinds)


def violations(node, value, path=""):
    out = set()
    if isinstance(value, dict) and ("properties" in node or node.get("type") == "object"):
        props = node.get("properties", {})
        for name in node.get("required", []):
            if name not in value:
                out.add(f"missing:{path + '.' if path else ''}{name}")
        for name, child in props.items():
            if name in value:
                p = f"{path}.{name}" if path else name
                if not _ok(child, value[name]):
                    out.add(f"type:{p}")
                else:
                    out |= violations(child, value[name], p)
    if isinstance(value, list) and isinstance(node.get("items"), dict):
        for e in value:
            if not _ok(node["items"], e):
                out.add(f"type:{path}[]")
            else:
                out |= violations(node["items"], e, f"{path}[]")
    return out


def decode_all(tables_dir: str) -> dict:
    reg = pq.read_table(f"{tables_dir}/contract_registry.parquet").to_pylist()
    contracts = {r["schema_id"]: r for r in reg}
    rows = pq.read_table(f"{tables_dir}/topic_log.parquet").to_pylist()
    out = {}
    for r in rows:
        if r["topic"] not in FRAMED:
            continue
        key = (r["topic"], r["partition"], r["offset"])
        v = r["value"]
        res = {"schema_id": None, "subject": None, "version": None, "payload": None, "errors": None}
        if v is None:
            res["outcome"] = "tombstone"
        elif len(v) < 6 or v[0] != 0:
            res["outcome"] = "bad_frame"
        else:
            sid = int.from_bytes(v[1:5], "big")
            c = contracts.get(sid)
            if c is None:
                res["outcome"] = "unknown_contract"
            else:
                res.update(schema_id=sid, subject=c["subject"], version=c["version"])
                try:
                    text = v[5:].decode("utf-8")
                    rec = json.loads(text, object_pairs_hook=_pairs, parse_constant=_bad_constant)
                    if not isinstance(rec, dict):
                        raise ValueError("not an object")
                except (ValueError, UnicodeDecodeError):
                    res["outcome"] = "undecodable"
                else:
                    errs = sorted(violations(json.loads(c["schema_json"]), rec))
                    res.update(payload=text, errors=errs, outcome="invalid" if errs else "ok")
        out[key] = res
    return out
