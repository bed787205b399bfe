"""Likely owners of badge codes that no assignment knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(code: str) -> Column:
    """The code with each one of its characters left out: (place, rest)."""
    rest = lambda i: F.concat(F.substr(F.col(code), F.lit(1), i - 1), F.substr(F.col(code), i + 1, F.length(code)))
    places = F.when(F.length(code) > 0, F.sequence(F.lit(1), F.length(code))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("place"), rest(i).alias("rest")))


def _keys(codes: DataFrame, code: str, whole_as: int, shorter_as: int) -> DataFrame:
    """A code under every text by which another one, an edit away, finds it.

    A replacement leaves the same rest at the same place.  An insertion makes
    the rest of one code the whole of the other; the two marks say which.
    """
    shorter = _shortened(code)
    key = lambda kind, text: F.struct(kind.alias("kind"), text.alias("text"))
    found = F.concat(
        F.array(key(F.lit(whole_as), F.col(code))),
        F.transform(shorter, lambda s: key(F.lit(shorter_as), s["rest"])),
        F.transform(shorter, lambda s: key(s["place"], s["rest"])),
    )
    return codes.select(code, F.explode(F.array_distinct(found)).alias("key"))


def likely_badge_owners(staged: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assigned codes one character away from each unknown code, with the days the unknown one was used.

    ``staged`` are typed rows (``stage_punches``).  ``free_days`` counts the days
    without a punch of the candidate: the closer to ``days``, the likelier the
    owner.  Codes meet through an index of their texts with one character left
    out, so no two lists of codes are compared pair by pair.  The index has some
    twenty rows a code, which Spark does not foresee; the merge join keeps it
    from being gathered in one place as a seemingly small list.
    """
    days = staged.filter("employee_code IS NOT NULL").select("employee_code", "work_date").distinct()
    assigned = assignments.select(F.col("employee_code").alias("candidate_code")).distinct()
    unknown = days.select("employee_code").distinct().join(assigned, F.col("employee_code") == F.col("candidate_code"), "left_anti")
    index = _keys(assigned, "candidate_code", -2, -1).hint("merge")
    pairs = _keys(unknown, "employee_code", -1, -2).join(index, "key").select("employee_code", "candidate_code").distinct()
    used = days.filter("work_date IS NOT NULL")
    busy = used.select(F.col("employee_code").alias("candidate_code"), "work_date", F.lit(1).alias("busy"))
    return (
        pairs.join(used, "employee_code", "left").join(busy, ["candidate_code", "work_date"], "left")
        .groupBy("employee_code", "candidate_code")
        .agg(F.count("work_date").alias("days"), F.count(F.when(F.col("work_date").isNotNull() & F.col("busy").isNull(), 1)).alias("free_days"))
    )
