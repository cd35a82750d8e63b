"""Column expressions for wide time-use survey tables.

A survey row holds a respondent's labor-force status (``telfs``), sex (``tesex``),
age (``teage``) and one column of minutes per activity, named ``t`` plus a six-digit
activity code.  This module turns codes into labels and column names into activity
groups.  All rules are data, so other surveys can pass their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity groups of the time-use report, in priority order: a column belongs to the
# first group with a prefix it starts with (case-sensitive).  t1801 and t1803 are
# primary needs and t1805 is work, although all three also start with t18.
TIME_USE_GROUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("primaryNeeds", ("t01", "t03", "t11", "t1801", "t1803")),
    ("work", ("t05", "t1805")),
    ("other", ("t02", "t04", "t06", "t07", "t08", "t09", "t10",
               "t12", "t13", "t14", "t15", "t16", "t18")),
)

GROUP_NAMES: tuple[str, ...] = tuple(name for name, _ in TIME_USE_GROUPS)

# An activity column is named t followed by a six-digit activity code.
ACTIVITY_COLUMN = re.compile(r"t[0-9]{6}")

# Age bands as (label, lowest age, highest age, highest included).  Ages outside
# every band, and null ages, get the default label.
Band = tuple[str, float, float, bool]

# The bands the time-use report computes: 22 and 55 fall into no band.
AGE_BANDS_AS_CODED: tuple[Band, ...] = (
    ("young", 15, 22, False),
    ("active", 23, 55, False),
)

# The bands as the report documents them: 22 is young and 55 is active.
AGE_BANDS_DOCUMENTED: tuple[Band, ...] = (
    ("young", 15, 22, True),
    ("active", 23, 55, True),
)

AGE_DEFAULT = "elder"


def classify_columns(
    names: Iterable[str],
    rules: Sequence[tuple[str, Sequence[str]]] = TIME_USE_GROUPS,
) -> dict[str, list[str]]:
    """Assign column names to groups by prefix; the first matching group wins.

    Returns every group of ``rules`` (possibly empty), each listing its columns in
    the order given.  Unmatched names are left out, so the groups are disjoint.
    """
    groups: dict[str, list[str]] = {name: [] for name, _ in rules}
    for column in names:
        group = group_of(column, rules)
        if group is not None:
            groups[group].append(column)
    return groups


def group_of(column: str, rules: Sequence[tuple[str, Sequence[str]]] = TIME_USE_GROUPS) -> str | None:
    """The group of one column name, or None if no prefix matches."""
    for name, prefixes in rules:
        if any(column.startswith(prefix) for prefix in prefixes):
            return name
    return None


def activity_columns(names: Iterable[str]) -> list[str]:
    """The activity columns (``t`` plus six digits) among ``names``, in order."""
    return [n for n in names if ACTIVITY_COLUMN.fullmatch(n)]


def employment_label(telfs: Column | str = "telfs") -> Column:
    """'working' for status 1 or 2 (at work or absent), else 'not working', null included."""
    c = F.col(telfs) if isinstance(telfs, str) else telfs
    return F.when((c >= 1) & (c < 3), F.lit("working")).otherwise(F.lit("not working"))


def sex_label(tesex: Column | str = "tesex") -> Column:
    """'male' for code 1, 'female' for every other value, null included."""
    c = F.col(tesex) if isinstance(tesex, str) else tesex
    return F.when(c == 1, F.lit("male")).otherwise(F.lit("female"))


def band_label(value: Column | str, bands: Sequence[Band], default: str) -> Column:
    """Label a number with the first band holding it; the default covers the rest."""
    c = F.col(value) if isinstance(value, str) else value
    expr = None
    for label, low, high, high_included in bands:
        upper = (c <= high) if high_included else (c < high)
        cond = (c >= low) & upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def age_label(teage: Column | str = "teage", bands: Sequence[Band] = AGE_BANDS_AS_CODED) -> Column:
    """Age band of a respondent: young, active or elder (the default)."""
    return band_label(teage, bands, AGE_DEFAULT)


def in_labor_force(telfs: Column | str = "telfs") -> Column:
    """Rows of the labor-force universe: status at most 4.  Null is not in it."""
    c = F.col(telfs) if isinstance(telfs, str) else telfs
    return c <= 4


def is_employed(telfs: Column | str = "telfs") -> Column:
    """Status 1 or 2; null counts as not employed."""
    c = F.col(telfs) if isinstance(telfs, str) else telfs
    return F.coalesce((c >= 1) & (c < 3), F.lit(False))


def row_total(columns: Sequence[str], as_type: str = "double") -> Column:
    """Sum of several columns in one row; null if any cell is null.

    Cells are cast to ``as_type`` first: DOUBLE keeps fractional minutes and adds
    whole minutes exactly, BIGINT cannot overflow where INT would.
    """
    if not columns:
        raise ValueError("cannot total an empty list of columns")
    return reduce(lambda a, b: a + b, [F.col(_quote(c)).cast(as_type) for c in columns])


def hours(columns: Sequence[str], group: str = "group") -> Column:
    """Total minutes of a column group in hours, unrounded; null if any cell is null."""
    if not columns:
        raise ValueError(f"activity group {group!r} has no columns")
    return row_total(columns) / F.lit(60.0)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
