"""Data-quality job: violations of every declared rule of the warehouse schema.

Per table, all row-level rules (NOT NULL, lengths, allowed values) are
counted in one aggregation pass, and all key and reference rules in a
second pass over exploded (rule, key) pairs.  Key rules count the rows
beyond the first of each repeated key; references count child rows whose
non-NULL key has no parent row.  Keys that are whole numbers, as all serial
ids are, are counted in a pass of their own that moves hardly any rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.schemas import RULES, TableRules

_OUT = ["table_name", "rule", "columns", "n_violations"]


def _row_rules(name: str, df: DataFrame, rules: TableRules) -> DataFrame | None:
    checks = []
    for col in rules.not_null:
        if col not in df.columns:
            continue
        checks.append(("not_null", col, F.count_if(F.col(col).isNull())))
    for col, limit in rules.lengths.items():
        if col in df.columns:
            checks.append((f"max_length_{limit}", col, F.count_if(F.char_length(col) > limit)))
    for col, values in rules.allowed.items():
        checks.append(("allowed_values", col,
                       F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*values))))
    if not checks:
        return None
    counted = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("columns"),
                              F.col(f"c{i}").cast("long").alias("n_violations"))
                     for i, (rule, col, _) in enumerate(checks)])
    return counted.select(F.explode(rows).alias("r")).select(
        F.lit(name).alias("table_name"), "r.rule", "r.columns", "r.n_violations")


def _whole_numbers(df: DataFrame, key: tuple[str, ...]) -> bool:
    return len(key) == 1 and key[0] in df.columns and isinstance(df.schema[key[0]].dataType, T.IntegralType)


def _number_key(name: str, df: DataFrame, column: str) -> DataFrame:
    """The rule of one key of whole numbers.

    64 neighbouring numbers share a group, in which each sets one bit; the
    numbers in use are the bits set.  Ids that lie together, as they do in the
    files of a load, are thus reduced before the shuffle.
    """
    number = F.col(column).cast("long")
    groups = df.where(number.isNotNull()).groupBy(F.shiftright(number, 6).alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))).alias("bits"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - F.bit_count("bits")), F.lit(0)).cast("long").alias("n_violations")).select(
        F.lit(name).alias("table_name"), F.lit("unique_key").alias("rule"), F.lit(column).alias("columns"), "n_violations")


def _keyed_rules(name: str, df: DataFrame, rules: TableRules, tables: dict[str, DataFrame]) -> DataFrame | None:
    """Reference rules of one table, and those of its keys that aren't whole numbers, from a single pass over it.

    Every row is exploded into one (rule, key) pair per key rule and per
    reference; the pairs are counted per distinct key with a partial
    aggregate.  A key rule's violations are the rows beyond the first of
    each repeated key; a reference's are the rows whose key has no parent,
    found with one anti-join against the parents' keys.
    """
    specs = []
    for key in rules.keys:
        if not set(key) <= set(df.columns) or _whole_numbers(df, key):
            continue
        value = (F.col(key[0]).cast("string") if len(key) == 1
                 else F.to_json(F.struct(*[F.col(c) for c in key])))
        present = F.col(key[0]).isNotNull() if len(key) == 1 else F.lit(True)
        specs.append(("unique_key", ",".join(key), value, present))
    parents = []
    for col, parent_name, parent_col in rules.references:
        parent = tables.get(parent_name)
        if parent is None or col not in df.columns:
            continue
        rule = f"references_{parent_name}.{parent_col}"
        specs.append((rule, col, F.col(col).cast("string"), F.col(col).isNotNull()))
        parents.append(parent.select(F.lit(rule).alias("rule"), F.lit(col).alias("columns"),
                                     F.col(parent_col).cast("string").alias("k")).distinct())
    if not specs:
        return None
    pairs = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(cols).alias("columns"), F.when(present, value).alias("k"))
        for rule, cols, value, present in specs]))
    counted = (df.select(pairs.alias("p")).select("p.*").where(F.col("k").isNotNull())
               .groupBy("rule", "columns", "k").agg(F.count(F.lit(1)).alias("n")))
    repeated = (counted.where(F.col("rule") == "unique_key")
                .groupBy("rule", "columns").agg(F.sum(F.col("n") - 1).alias("n_violations")))
    parts = [repeated]
    if parents:
        known = parents[0]
        for extra in parents[1:]:
            known = known.unionByName(extra)
        orphans = (counted.where(F.col("rule") != "unique_key").join(known, ["rule", "columns", "k"], "left_anti")
                   .groupBy("rule", "columns").agg(F.sum("n").alias("n_violations")))
        parts.append(orphans)
    found = parts[0]
    for extra in parts[1:]:
        found = found.unionByName(extra)
    # Rules without any violation still get a row, with 0.
    listed = df.sparkSession.createDataFrame([(rule, cols) for rule, cols, _, _ in specs],
                                             "rule string, columns string")
    out = listed.join(found, ["rule", "columns"], "left")
    return out.select(F.lit(name).alias("table_name"), "rule", "columns",
                      F.coalesce(F.col("n_violations"), F.lit(0)).cast("long").alias("n_violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, columns, n_violations) for every rule of the given tables.

    ``tables`` maps table names to typed tables; rules of absent tables and
    columns and references to absent parents are skipped.  Each table is read once
    for its row rules, once for each key of whole numbers, and once for its other
    key and reference rules.
    """
    parts = []
    for name, rules in RULES.items():
        df = tables.get(name)
        if df is None:
            continue
        numbers = [_number_key(name, df, key[0]) for key in rules.keys if _whole_numbers(df, key)]
        parts += [part for part in (_row_rules(name, df, rules), *numbers, _keyed_rules(name, df, rules, tables)) if part is not None]
    return reduce(DataFrame.unionByName, parts).select(*_OUT)
