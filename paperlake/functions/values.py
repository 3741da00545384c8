"""Reading leaderboard metric text and checking preprint identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperlake.functions.labels import SPACE

# A decimal number, optionally followed by a percent sign or an M (millions).
METRIC_VALUE = r"^([+-]?(?:\d+(?:\.\d*)?|\.\d+))[%M]?\z"

# Preprint identifier: YYMM.NNNN or YYMM.NNNNN.
ARXIV_ID = r"^\d{4}\.\d{4,5}\z"


def metric_number(c: Column | str) -> Column:
    """Metric text to a double as written: '85.3%' -> 85.3, '12.1M' -> 12.1, '-' -> null."""
    raw = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(raw, f"^{SPACE}|{SPACE}$", "")
    return F.when(s.rlike(METRIC_VALUE),
                  F.regexp_extract(s, METRIC_VALUE, 1).try_cast("double"))


def arxiv_problem(c: Column | str) -> Column:
    """'blank', 'bad_format', 'bad_month' or null (well formed) for an identifier."""
    s = F.col(c) if isinstance(c, str) else c
    month = F.substring(s, 3, 2).try_cast("int")
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(F.regexp_replace(s, SPACE, "") == "", F.lit("blank"))
            .when(~s.rlike(ARXIV_ID), F.lit("bad_format"))
            .when(~month.between(1, 12), F.lit("bad_month")))
