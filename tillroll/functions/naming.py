"""Naming rules for landed files and their columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix put before a table name that would start with a digit.
DIGIT_PREFIX = "ii"
# File-name markers that class a file as warehouse data.
WAREHOUSE_MARKERS = ("iidw_",)
WAREHOUSE_CLASS = "warehouse_data"
ADHOC_CLASS = "adhoc_data"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def table_name_from_file(file_name: str | Column, prefix: str = DIGIT_PREFIX) -> Column:
    """Remove every '.csv', then every '.json', then spaces and underscores;
    prefix a leading digit; lower-case."""
    name = _c(file_name)
    for piece in (".csv", ".json", " ", "_"):
        name = F.replace(name, F.lit(piece), F.lit(""))
    name = F.when(name.rlike("^[0-9]"), F.concat(F.lit(prefix), name)).otherwise(name)
    return F.lower(name)


def data_class(file_name: str | Column, markers=WAREHOUSE_MARKERS) -> Column:
    """'warehouse_data' when the name contains any marker, else 'adhoc_data'."""
    name = _c(file_name)
    hit = F.lit(False)
    for m in markers:
        hit = hit | name.contains(m)
    return F.when(hit, F.lit(WAREHOUSE_CLASS)).otherwise(F.lit(ADHOC_CLASS))


def safe_column_name(name: str | Column) -> Column:
    """Every character other than a letter, digit or '_' becomes '_'."""
    return F.regexp_replace(_c(name), "[^A-Za-z0-9_]", "_")


def numbered_repeats(header: str | Column) -> Column:
    """Repeated header names get '.1', '.2' ... in order of appearance."""
    h = _c(header)
    return F.transform(h, lambda name, i: F.when(
        F.size(F.filter(F.slice(h, 1, i), lambda x: x == name)) == 0, name
    ).otherwise(F.concat(name, F.lit("."),
                         F.size(F.filter(F.slice(h, 1, i), lambda x: x == name)).cast("string"))))


def unique_with_suffix(header: str | Column, suffix: str = "a") -> Column:
    """Left to right, a name not yet given keeps its name; a repeat gets
    ``suffix`` appended again and again until it equals no header name and
    no name already given."""
    h = _c(header)
    n = F.size(h)

    def step(given, name):
        def free(k):
            cand = F.concat(name, F.repeat(F.lit(suffix), k))
            return ~F.array_contains(h, cand) & ~F.array_contains(given, cand)
        first_free = F.element_at(F.filter(F.sequence(F.lit(1), n + F.size(given) + 1), free), 1)
        new = F.when(~F.array_contains(given, name), name).otherwise(
            F.concat(name, F.repeat(F.lit(suffix), first_free)))
        return F.concat(given, F.array(new))

    return F.aggregate(h, F.array().cast("array<string>"), step)
