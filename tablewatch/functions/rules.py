"""Pass/fail rules for profiling tables.

A rule is a boolean Column.  NULL handling is part of each rule: most replace
NULL with a default first, and a predicate that is still NULL fails.  Rules can
also come as Spark SQL text (``parse_rule``), optionally led by ``WHERE``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewatch.functions.dates import days_before, to_date_value

# A leading WHERE keyword in any case, and the blanks after it.
WHERE_PREFIX = r"(?i)^where\b\s*"


def strip_where(predicate: Column) -> Column:
    """Trim a predicate and drop a leading ``WHERE`` keyword (any case)."""
    return F.regexp_replace(F.trim(predicate), WHERE_PREFIX, "")


def bare_predicate_text(predicate: str) -> str:
    """Python twin of :func:`strip_where` for predicate strings held on the driver."""
    import re

    return re.sub(r"^where\b\s*", "", predicate.strip(" "), flags=re.IGNORECASE)


def parse_rule(predicate: str) -> Column:
    """A trusted Spark SQL predicate string as a Column."""
    return F.expr(bare_predicate_text(predicate))


def rule_equals(column: str, value, default) -> Column:
    """Equality after replacing NULL with ``default``."""
    return F.coalesce(F.col(column), F.lit(default)) == F.lit(value)


def rule_recent(column: str, as_of: dt.date | str, days: int) -> Column:
    """Dated on or after ``as_of - days``; no upper bound, NULL fails."""
    return F.col(column) >= F.lit(days_before(as_of, days))


def rule_above(column: str, threshold, default=0) -> Column:
    """Strictly above a threshold; NULL counts as ``default``."""
    return F.coalesce(F.col(column), F.lit(default)) > F.lit(threshold)


def rule_true(column: str) -> Column:
    """A boolean flag; NULL counts as false."""
    return F.coalesce(F.col(column), F.lit(False))


def rule_in_set(column: str, values, default) -> Column:
    """Membership after replacing NULL with ``default``."""
    return F.coalesce(F.col(column), F.lit(default)).isin(list(values))


def rule_today_or_null(column: str, as_of: dt.date | str) -> Column:
    """Dated ``as_of``; a NULL date passes."""
    day = F.lit(to_date_value(as_of))
    return F.coalesce(F.col(column), day) == day


def rule_between(column: str, low, high, default=0) -> Column:
    """Inside ``[low, high]``, both ends included; NULL counts as ``default``."""
    return F.coalesce(F.col(column), F.lit(default)).between(F.lit(low), F.lit(high))


def account_rules(as_of: dt.date | str) -> dict[str, Column]:
    """The seven profile rules for account records, by output name.

    They mirror the monitored rule set: status 'active' (NULL is 'unknown'),
    created in the last 30 days, amount above 1000 (NULL is 0), verified (NULL
    is false), category A, B or C (NULL is 'unknown'), updated today (NULL
    passes) and age from 18 to 65 (NULL is 0).
    """
    return {
        "status_active": rule_equals("status", "active", default="unknown"),
        "created_recent": rule_recent("created_date", as_of, 30),
        "amount_above": rule_above("amount", 1000),
        "verified": rule_true("is_verified"),
        "category_in_set": rule_in_set("category", ["A", "B", "C"], default="unknown"),
        "updated_today": rule_today_or_null("updated_date", as_of),
        "age_in_range": rule_between("age", 18, 65),
    }
