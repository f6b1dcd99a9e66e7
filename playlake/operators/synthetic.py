"""Synthetic tables from a column specification, generated by Spark.

A specification lists columns with a kind and its constraints; every value is
a Column expression over `spark.range`, drawing from a hash of (row id,
column name, seed), so any number of rows is generated in parallel and the
same seed always gives the same table.

Column kinds and their constraint keys:

* `int`: `start_range`, `end_range`, `incremental_by` (0 draws uniformly in
  the range; a positive step counts from start + step and emits one 0 after
  reaching the end before restarting); a non-empty `default` list is drawn
  from instead. With `top_share`, the first value gets this share of the rows
  and the others follow a power law, as videos and viewers do.
* `float`: `start_range`, `end_range`, `precision`, or a `default` list.
* `bool`: a fair coin, or a `default` list.
* `str`: `prefix`, `min_len`..`max_len` lower-case letters, `suffix`, or a
  `default` list; with `allow_null` either is NULL one time in 11.
* `date`, `datetime`: a uniform second in [start, end), formatted with the
  given Python `strftime` pattern.
An unknown kind gives NULL; when a name repeats, the last specification wins.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PY_TO_SPARK = {"%d": "dd", "%m": "MM", "%Y": "yyyy", "%H": "HH", "%M": "mm", "%S": "ss", "%y": "yy"}


def _hash(name: str, seed: int, salt: int = 0) -> Column:
    return F.abs(F.xxhash64(F.col("id"), F.lit(name), F.lit(seed), F.lit(salt)) % F.lit(1 << 52))


def _pick(values: list, h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def _some_null(value: Column, name: str, seed: int) -> Column:
    return F.when(F.pmod(_hash(name, seed, 1), F.lit(11)) != 0, value)


def _spark_pattern(py: str) -> str:
    out = py
    for k, v in _PY_TO_SPARK.items():
        out = out.replace(k, v)
    return out


def _parse_time(text: str, pattern: str) -> int:
    return int(datetime.strptime(text, pattern).replace(tzinfo=timezone.utc).timestamp())


def column_expr(name: str, kind: str, rule: dict, seed: int) -> Column:
    h = _hash(name, seed)
    default = rule.get("default") or []
    if kind in ("int", "float", "bool", "str") and default:
        picked = _pick(default, h)
        return _some_null(picked, name, seed) if kind == "str" and rule.get("allow_null") else picked
    if kind == "int":
        start, end, step = int(rule["start_range"]), int(rule["end_range"]), int(rule.get("incremental_by", 0) or 0)
        if step <= 0 and rule.get("top_share") and end > start:
            # The inverse of the distribution function: u^k of the range, so that its first 1/n gets `top_share`.
            n = end - start + 1
            power = max(1.0, math.log(n) / -math.log(min(float(rule["top_share"]), 0.999)))
            return (F.lit(start) + F.floor(F.pow(h / F.lit(float(1 << 52)), F.lit(power)) * n)).cast("long")
        if step <= 0:
            return (F.lit(start) + F.pmod(h, F.lit(end - start + 1))).cast("long")
        m = max(1, math.ceil((end - start) / step))
        i = F.pmod(F.col("id"), F.lit(m + 1))
        return F.when(i == m, F.lit(0)).otherwise(F.lit(start) + (i + 1) * F.lit(step)).cast("long")
    if kind == "float":
        u = h / F.lit(float(1 << 52))
        start, end = float(rule["start_range"]), float(rule["end_range"])
        return F.round(F.lit(start) + u * F.lit(end - start), int(rule.get("precision", 2)))
    if kind == "bool":
        return F.pmod(h, F.lit(2)) == 0
    if kind == "str":
        lo, hi = int(rule.get("min_len", 1)), int(rule.get("max_len", 1))
        length = F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))
        letters = F.transform(
            F.sequence(F.lit(1), length.cast("int")),
            lambda i: F.char(F.lit(97) + F.pmod(F.xxhash64(F.col("id"), F.lit(name), F.lit(seed), i), F.lit(26))),
        )
        text = F.concat(F.lit(rule.get("prefix", "")), F.array_join(letters, ""), F.lit(rule.get("suffix", "")))
        return _some_null(text, name, seed) if rule.get("allow_null") else text
    if kind in ("date", "datetime"):
        if kind == "date":
            pattern = rule.get("date_format", "%d/%m/%Y")
            start, end = _parse_time(rule["start_date"], pattern), _parse_time(rule["end_date"], pattern)
        else:
            pattern = rule.get("date_time_format", "%d/%m/%Y %H:%M:%S")
            start, end = _parse_time(rule["start_date_time"], pattern), _parse_time(rule["end_date_time"], pattern)
        second = F.lit(start) + F.pmod(h, F.lit(max(1, end - start)))
        return F.date_format(F.timestamp_seconds(second), _spark_pattern(pattern))
    return F.lit(None)


def synthetic_table(spark: SparkSession, spec: dict, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """`rows` rows following `spec["data_info"]`, generated in parallel."""
    columns: dict[str, Column] = {}
    for item in spec["data_info"]:
        columns[item["var_name"]] = column_expr(item["var_name"], item["var_type"], item.get("var_constraint", {}), seed)
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    return base.select("id", *[expr.alias(name) for name, expr in columns.items()])
