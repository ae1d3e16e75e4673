"""Loading all tables although some raw rows are bad: rows that break a rule are set aside with their reasons.

Every raw row is judged by the rules of the table that it is loaded into:
number form and range, not-null columns, text lengths, known continents and
unique keys.  Sound rows are staged and loaded as usual.  The others are
written unchanged, with the names of all rules they break, beside the loaded
tables of the same version.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.text_numbers import space_trimmed
from pitlane.operators.dedupe import first_per_key
from pitlane.schemas import RULES
from pitlane.sources import full_load, loaders, warehouse
from pitlane.sources.scan import ROW_ORDER, read_raw

#: The raw tables, and whether their rows are numbered in the order of the file.
RAW_TABLES = {"countries": True, "time_zones": True, "feature_codes": True, "cities": False, "regions": False, "airports": False,
              "circuits": False, "constructors": True, "drivers": False, "races": False, "qualifying": False, "results": False,
              "driver_standings": False, "constructor_standings": False}

_STANDINGS = {"season": "int", "round": "int", "position": "rounded", "points": "decimal(8,2)", "wins": "rounded"}
#: Text columns that must hold a number, and of which type; "rounded" is an integer after rounding.
NUMBERS = {
    "time_zones": {"gmt_offset": "decimal(5,1)", "dst_offset": "decimal(5,1)", "raw_offset": "decimal(5,1)"},
    "results": {"grid": "int", "position_order": "rounded", "points": "decimal(6,2)", "laps": "int"},
    "driver_standings": _STANDINGS,
    "constructor_standings": _STANDINGS,
}
#: In these tables a blank text is no number; elsewhere it stands for NULL.
BLANK_IS_BROKEN = ["time_zones"]

#: The column that lists the broken rules of a row that was set aside.
REASONS = "broken_rules"


def _number(text: Column, kind: str) -> Column:
    return text.try_cast("decimal(38,0)").try_cast("int") if kind == "rounded" else text.try_cast(kind)


def _too_long(text: Column, limit: int) -> Column:
    """Whether more than spaces exceed the length; characters are only counted where there are more bytes than that."""
    return (F.octet_length(text) > limit) & (F.char_length(F.rtrim(text)) > limit)


def _loaded_rows(name: str, raw: DataFrame) -> DataFrame:
    """The rows that a load takes at all: the first of each country id, and feature codes with a dot."""
    if name == "countries":
        without_id = raw.where(F.col("id").isNull())
        return first_per_key(raw.where(F.col("id").isNotNull()).withColumn("_at", F.col(ROW_ORDER)), ["id"], ROW_ORDER).withColumnRenamed(
            "_at", ROW_ORDER).unionByName(without_id)
    return raw.where(F.col("code").contains(".")) if name == "feature_codes" else raw


def _stored(name: str, raw: DataFrame) -> dict[str, Column]:
    """The values that a row gives to the columns of its table; text is cut where only spaces exceed the length."""
    values = {column: F.col(column) for column in raw.columns}
    if name == "drivers":
        values["driver_id"] = F.col("driver_ref")
    if name == "feature_codes":
        values |= {column: F.split_part("code", F.lit("."), F.lit(i)) for i, column in enumerate(("feature_class", "feature_code"), 1)}
        del values["code"]
    for column, kind in NUMBERS.get(name, {}).items():
        values[column] = _number(space_trimmed(column), kind)
    for column, limit in _lengths(name).items():
        if column in values:
            text = values[column]
            values[column] = F.when((F.octet_length(text) > limit) & ~_too_long(text, limit), F.left(text, F.lit(limit))).otherwise(text)
    return values


def _lengths(name: str) -> dict[str, int]:
    return RULES[name].lengths | (RULES["airport_types"].lengths if name == "airports" else {})


def _judge(name: str, raw: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The rows that a load takes, and for each rule whether a row breaks it (never NULL).

    All rows that share the value of a unique key break its rule, whatever
    else is wrong with them.  Keys are counted before they meet the rows
    again, so a value that very many rows share is no burden to one task.
    """
    rules, rows, values = RULES[name], _loaded_rows(name, raw), _stored(name, raw)
    broken = []
    for column, kind in NUMBERS.get(name, {}).items():
        given = F.col(column).isNotNull() if name in BLANK_IS_BROKEN else F.trim(column) != ""
        broken.append((f"number ({column})", given & _number(F.trim(column), kind).isNull()))
    for column in [*rules.not_null, *(["type"] if name == "airports" else [])]:
        if column in values:
            empty = F.coalesce(F.trim(column), F.lit("")) == "" if column in NUMBERS.get(name, {}) else values[column].isNull()
            broken.append((f"not_null ({column})", empty))
    for column, limit in _lengths(name).items():
        if column in values:
            text = F.col(column) if column in raw.columns else values[column]
            broken.append((f"max_length_{limit} ({column})", _too_long(text, limit)))
    for column, parent, key in rules.references:
        if parent == "continents":  # all other parents are derived from the rows, or have no children in a load
            broken.append((f"references_{parent}.{key} ({column})", ~values[column].isin([code for code, _ in loaders.CONTINENTS])))
    for i, key in enumerate(key for key in rules.keys if set(key) <= set(values)):
        complete = reduce(Column.__and__, [values[column].isNotNull() for column in key])
        rows = rows.withColumn(f"_key{i}", F.when(complete, F.struct(*[values[column].alias(column) for column in key])))
        repeated = rows.where(F.col(f"_key{i}").isNotNull()).groupBy(f"_key{i}").count().where("count > 1")
        rows = rows.join(repeated.select(f"_key{i}", F.lit(True).alias(f"_again{i}")), f"_key{i}", "left")
        broken.append((f"unique_key ({','.join(key)})", F.col(f"_again{i}")))
    return rows, {rule: F.coalesce(condition, F.lit(False)) for rule, condition in broken}


def _reasons(broken: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in broken.items()])).alias(REASONS)


def judged(name: str, raw: DataFrame) -> DataFrame:
    """The rows that a load takes, with the rules each one breaks in :data:`REASONS`."""
    rows, broken = _judge(name, raw)
    return rows.select(*raw.columns, _reasons(broken))


def divided(name: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sound rows that a load takes, and the others with their reasons.

    Reasons are listed for broken rows only: an array for every row costs far
    more than asking whether it breaks any rule.
    """
    rows, broken = _judge(name, raw)
    is_broken = reduce(Column.__or__, broken.values())
    return rows.where(~is_broken).select(*raw.columns), rows.where(is_broken).select(*raw.columns, _reasons(broken))


def _as_stored(name: str, sound: DataFrame) -> DataFrame:
    """Sound rows without the spaces by which their texts are longer than their columns."""
    values = {column: F.left(column, F.lit(limit)) for column, limit in _lengths(name).items()}
    if name == "feature_codes":
        stored = _stored(name, sound)
        values["code"] = F.concat_ws(".", stored["feature_class"], stored["feature_code"])
    return sound.select(*[values[column].alias(column) if column in values else F.col(column) for column in sound.columns])


def load_with_quarantine(spark: SparkSession, source_dir: str, warehouse_root: str, parallel_writes: int = 4) -> DataFrame:
    """Load all sound rows of ``source_dir`` into a new version; (table_name, n_loaded, n_set_aside) per raw table.

    The rows set aside are the tables ``set_aside_<name>`` of the version,
    which becomes visible only after all tables are written and every rule
    was checked once more on the loaded ones.
    """
    staging = warehouse.scratch_path(spark, "sound-rows")

    def stage(name: str) -> DataFrame:
        sound, broken = divided(name, read_raw(spark, source_dir, name, RAW_TABLES[name]))
        sound = _as_stored(name, sound)
        (sound.orderBy(ROW_ORDER).drop(ROW_ORDER) if RAW_TABLES[name] else sound).write.parquet(f"{staging}/{name}.parquet")
        return broken.drop(ROW_ORDER)

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        aside = {f"set_aside_{name}": broken for name, broken in zip(RAW_TABLES, pool.map(stage, RAW_TABLES))}
    written = full_load.publish_if_sound(spark, full_load.all_tables(spark, staging) | aside, warehouse_root)
    counts = [written[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("n_loaded"))
              .crossJoin(written[f"set_aside_{name}"].agg(F.count("*").alias("n_set_aside"))) for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, counts)
