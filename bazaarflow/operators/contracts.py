"""Record contracts: the registry, resolution of schema ids, and validation.

Contracts are draft-07 JSON Schemas kept in a registry table, one row per
(subject, version) with a numeric schema id. Validation runs on Spark
variants: each message is parsed once with ``try_parse_json`` and every
declared path is checked with ``try_variant_get`` and ``schema_of_variant``,
so no row leaves the JVM. The registry itself is metadata: a handful of
rows per subject. It is read once per job, like a client fetching schemas at
start-up, and compiled into column expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


def _empty() -> Column:
    return F.array().cast("array<string>")


_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("DOUBLE", "FLOAT")


@dataclass(frozen=True)
class Contract:
    schema_id: int
    subject: str
    version: int
    schema: dict


def latest_contracts(registry: DataFrame) -> DataFrame:
    """The highest version registered for each subject (exact text)."""
    best = F.max_by(F.struct("schema_id", "version", "registered_at", "schema_json"), "version")
    return (registry.groupBy("subject").agg(best.alias("c"))
            .select("subject", "c.schema_id", "c.version", "c.registered_at", "c.schema_json"))


def latest_schema_id(registry: DataFrame, subject: str) -> Column:
    """A scalar column holding the newest schema id of ``subject``."""
    row = (registry.where(F.col("subject") == subject)
           .orderBy(F.desc("version")).select("schema_id").limit(1).collect())
    if not row:
        raise ValueError(f"no contract is registered for subject {subject!r}")
    return F.lit(int(row[0][0])).cast("int")


def load_contracts(registry: DataFrame) -> list[Contract]:
    """Read the registry's rows into compiled contracts."""
    rows = registry.select("schema_id", "subject", "version", "schema_json").collect()
    return [Contract(int(r.schema_id), r.subject, int(r.version), json.loads(r.schema_json)) for r in rows]


def resolve_contracts(decoded: DataFrame, registry: DataFrame, id_col: str = "raw_schema_id") -> DataFrame:
    """Attach subject and version to each message by its schema id.

    Every job holds the whole registry as compiled contracts anyway, so it is
    broadcast instead of shuffling the messages.
    """
    ids = registry.select(F.col("schema_id").cast("bigint").alias("_sid"),
                          F.col("schema_id").alias("schema_id"), "subject", "version")
    return decoded.join(F.broadcast(ids), decoded[id_col] == ids["_sid"], "left").drop("_sid")


def _types(node: dict) -> list[str]:
    kind = node.get("type")
    if kind is None:
        return []
    return [kind] if isinstance(kind, str) else list(kind)


def _lit(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_NO_ERRORS = "cast(array() as array<string>)"
_NO_ITEMS = "cast(array() as array<variant>)"


def _kind_sql(kind: str, tag: str, value: str) -> str:
    if kind == "string":
        return f"{tag} = 'STRING'"
    if kind == "boolean":
        return f"{tag} = 'BOOLEAN'"
    if kind == "null":
        return f"{tag} = 'VOID'"
    if kind == "object":
        return f"startswith({tag}, 'OBJECT')"
    if kind == "array":
        return f"startswith({tag}, 'ARRAY')"
    ints = ", ".join(_lit(k) for k in _INTEGER_KINDS)
    if kind == "integer":
        whole_decimal = f"(startswith({tag}, 'DECIMAL') AND endswith({tag}, ',0)'))"
        fractional = f"({tag} IN ('DOUBLE', 'FLOAT') OR startswith({tag}, 'DECIMAL'))"
        whole = f"(try_variant_get({value}, '$', 'double') % 1 = 0)"
        return f"({tag} IN ({ints}) OR {whole_decimal} OR ({fractional} AND {whole}))"
    if kind == "number":
        nums = ", ".join(_lit(k) for k in _NUMBER_KINDS)
        return f"({tag} IN ({nums}) OR startswith({tag}, 'DECIMAL'))"
    return "true"


def _type_ok(value: str, tag: str, node: dict) -> str:
    kinds = _types(node)
    if not kinds:
        return "true"
    return "(" + " OR ".join(f"coalesce({_kind_sql(k, tag, value)}, false)" for k in kinds) + ")"


def _key(name: str) -> str:
    return "['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _concat(parts: list[str]) -> str:
    return "flatten(array(" + ", ".join(f"coalesce({p}, {_NO_ERRORS})" for p in parts) + "))"


def _errors(lookup, node: dict, path: str, json_path: str, depth: int = 0) -> list[str]:
    """SQL expressions for the violations below a value of the node's type.

    ``lookup(json_path)`` gives SQL for (value, type tag) of a path relative
    to the value being checked. Each expression yields an array of
    violation texts or null.
    """
    parts: list[str] = []
    kinds = _types(node)
    if "object" in kinds or "properties" in node:
        props = node.get("properties", {})
        required = node.get("required", [])
        for name in list(props) + [r for r in required if r not in props]:
            child_path = f"{path}.{name}" if path else name
            child_json = json_path + _key(name)
            child, tag = lookup(child_json)
            if name in required:
                parts.append(f"CASE WHEN {child} IS NULL THEN array({_lit('missing:' + child_path)}) END")
            if name in props:
                child_node = props[name]
                ok = _type_ok(child, tag, child_node)
                parts.append(f"CASE WHEN {child} IS NOT NULL AND NOT {ok} THEN array({_lit('type:' + child_path)}) END")
                nested = _errors(lookup, child_node, child_path, child_json, depth)
                if nested:
                    parts.append(f"CASE WHEN {child} IS NOT NULL AND {ok} THEN {_concat(nested)} END")
    if ("array" in kinds or "items" in node) and isinstance(node.get("items"), dict):
        item = node["items"]
        item_path = f"{path}[]"
        here, _ = lookup(json_path)
        e = f"e{depth}"

        def inner_lookup(p: str) -> tuple[str, str]:
            value = f"try_variant_get({e}, {_lit('$' + p)}, 'variant')"
            return value, f"schema_of_variant({value})"

        ok = _type_ok(e, f"schema_of_variant({e})", item)
        nested = _errors(inner_lookup, item, item_path, "", depth + 1)
        inner = _concat(nested) if nested else _NO_ERRORS
        body = (f"concat(coalesce(CASE WHEN NOT {ok} THEN array({_lit('type:' + item_path)}) END, {_NO_ERRORS}), "
                f"coalesce(CASE WHEN {ok} THEN {inner} END, {_NO_ERRORS}))")
        elems = f"coalesce(try_variant_get({here}, '$', 'array<variant>'), {_NO_ITEMS})"
        parts.append(f"flatten(transform({elems}, {e} -> {body}))")
    return parts


def _finish(parts: list[str]) -> str:
    if not parts:
        return _NO_ERRORS
    return f"array_sort(array_distinct({_concat(parts)}))"


def contract_errors(record: str, contract: Contract) -> Column:
    """Sorted distinct violations of the parsed record in column ``record``."""
    def lookup(p: str) -> tuple[str, str]:
        if p == "":
            return f"`{record}`", f"schema_of_variant(`{record}`)"
        value = f"try_variant_get(`{record}`, {_lit('$' + p)}, 'variant')"
        return value, f"schema_of_variant({value})"

    return F.expr(_finish(_errors(lookup, contract.schema, "", "")))


def with_validation(df: DataFrame, record: str, schema_id: str, contracts: list[Contract],
                    name: str = "errors") -> DataFrame:
    """Add ``name``: violations of each record against the contract its schema id names.

    Null when the schema id names no contract. Contracts with identical
    schemas are compiled once, and every JSON path outside arrays is read
    once into a column that all contracts share.
    """
    paths: dict[str, int] = {}

    def lookup(p: str) -> tuple[str, str]:
        if p == "":
            return f"`{record}`", f"schema_of_variant(`{record}`)"
        i = paths.setdefault("$" + p, len(paths))
        return f"`_cv{i}`", f"`_ct{i}`"

    by_schema: dict[str, list[int]] = {}
    for c in contracts:
        by_schema.setdefault(json.dumps(c.schema, sort_keys=True), []).append(c.schema_id)
    branches = []
    for text, ids in by_schema.items():
        check = _finish(_errors(lookup, json.loads(text), "", ""))
        branches.append(f"WHEN `{schema_id}` IN ({', '.join(str(i) for i in ids)}) THEN {check}")
    if not branches:
        return df.withColumn(name, F.lit(None).cast("array<string>"))
    values = [f"try_variant_get(`{record}`, {_lit(p)}, 'variant') AS `_cv{i}`" for p, i in paths.items()]
    tags = [f"schema_of_variant(`_cv{i}`) AS `_ct{i}`" for i in paths.values()]
    staged = df.selectExpr("*", *values).selectExpr("*", *tags)
    helper = [f"_cv{i}" for i in paths.values()] + [f"_ct{i}" for i in paths.values()]
    return staged.selectExpr("*", f"CASE {' '.join(branches)} END AS `{name}`").drop(*helper)


def spark_type(node: dict) -> str:
    """The Spark type a contract node describes, as DDL."""
    kinds = [k for k in _types(node) if k != "null"]
    kind = kinds[0] if kinds else "string"
    if kind == "object" or "properties" in node:
        fields = ", ".join(f"`{name}`: {spark_type(child)}" for name, child in node.get("properties", {}).items())
        return f"struct<{fields}>"
    if kind == "array":
        return f"array<{spark_type(node.get('items', {}))}>"
    return {"string": "string", "integer": "bigint", "number": "double", "boolean": "boolean"}.get(kind, "string")


def record_schema(contract: Contract) -> str:
    """The contract's record type as DDL for ``from_json``."""
    return spark_type(contract.schema)


def newest(contracts: list[Contract], subject: str) -> Contract:
    """The highest version of ``subject``."""
    matching = [c for c in contracts if c.subject == subject]
    if not matching:
        raise ValueError(f"no contract is registered for subject {subject!r}")
    return max(matching, key=lambda c: c.version)
