"""Renaming raw JMX attribute readings into labelled metric samples.

Rename rules are ordered; the first rule whose regular expression matches
the whole attribute wins, even when a later rule is more specific.
``$1``..``$9`` in the rule's name and in its label keys and values are
replaced by the capture groups. The rules are a short configuration table;
they are read once and compiled into one ``CASE`` expression, so the
readings are renamed in a single pass without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _anchored(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _load_rules(rules: DataFrame) -> list:
    return rules.orderBy("rule_order").collect()


def _first_match(attribute: Column, rows: list) -> Column:
    chosen = None
    for r in rows:
        hit = attribute.rlike(_anchored(r.pattern))
        chosen = F.when(hit, F.lit(int(r.rule_order))) if chosen is None else chosen.when(hit, F.lit(int(r.rule_order)))
    return chosen if chosen is not None else F.lit(None).cast("int")


def _by_rule(rule: Column, rows: list, build) -> Column:
    out = None
    for r in rows:
        expr = build(r)
        cond = rule == int(r.rule_order)
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    return out


def _template(attribute: Column, pattern: str, template: str) -> Column:
    return F.regexp_replace(attribute, F.lit(_anchored(pattern)), F.lit(template))


def _labels(attribute: Column, r, job: Column, instance: Column) -> Column:
    keys = [F.lit("job"), F.lit("instance")]
    values = [job, instance]
    for k, v in (r.labels or {}).items():
        keys.append(_template(attribute, r.pattern, k))
        values.append(_template(attribute, r.pattern, v))
    entries = F.arrays_zip(F.array(*keys).alias("k"), F.array(*values).alias("v"))
    kept = F.filter(entries, lambda e: (F.coalesce(e["k"], F.lit("")) != "") & (F.coalesce(e["v"], F.lit("")) != ""))
    # Target labels (job, instance) come first and win over a rule label with the same key.
    first_of_key = F.filter(kept, lambda e, i: ~F.array_contains(F.slice(F.transform(kept, lambda x: x["k"]), 1, i), e["k"]))
    return F.map_from_entries(first_of_key)


def matched_rule(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_order`` of the first matching rule, null when none matches."""
    rows = _load_rules(rules)
    return readings.withColumn("rule_order", _first_match(F.col("attribute"), rows))


def normalize_metrics(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Samples ``metric, labels, type, ts, value, rule_order, attribute``.

    Readings that no rule matches are left out; repeated readings stay.
    """
    rows = _load_rules(rules)
    attr = F.col("attribute")
    tagged = readings.withColumn("rule_order", _first_match(attr, rows)).where(F.col("rule_order").isNotNull())
    rule = F.col("rule_order")
    name = _by_rule(rule, rows, lambda r: F.lower(_template(attr, r.pattern, r.name)))
    labels = _by_rule(rule, rows, lambda r: _labels(attr, r, F.col("job"), F.col("instance")))
    kind = _by_rule(rule, rows, lambda r: F.lit(r.type))

    def value_of(r) -> Column:
        if r.value is not None:
            return F.when(F.col("value").isNotNull(), F.lit(float(r.value)))
        if r.value_factor is not None:
            return F.col("value") * F.lit(float(r.value_factor))
        return F.col("value")

    value = _by_rule(rule, rows, value_of)
    return tagged.select(name.alias("metric"), labels.alias("labels"), kind.alias("type"), "ts",
                         value.cast("double").alias("value"), rule.cast("int").alias("rule_order"), "attribute")


def unmatched_attributes(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Attributes no rule matches: ``attribute, readings, instances, first_seen, last_seen``."""
    missed = matched_rule(readings, rules).where(F.col("rule_order").isNull())
    return missed.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("instance").alias("instances"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
