"""Parsing of the catalogue's raw date strings.

Accepted: ``YYYY-MM-DD``, ``YYYY-MM`` or ``YYYY``, optionally followed by
``T`` or a space and a time of day. A missing month or day is 1 and a missing
time is midnight. Everything else (``MM/DD/YYYY``, impossible dates such as
``2019-02-30``, ``''``, null) gives null rather than failing the job.

The value is rebuilt in canonical ISO form and cast with ``try_cast`` to
``timestamp_ntz``, which does not depend on the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, optional month, optional day, optional time of day (HH:MM[:SS[.fraction]]).
CATALOGUE_DATE = (r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?"
                  r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?\z")

# Parts of the further formats that callers may allow, such as ``month/day/year``.
DATE_PARTS = {"year": r"(\d{4})", "month": r"(\d{1,2})", "day": r"(\d{1,2})"}


def _part_or(s: Column, group: int, default: str) -> Column:
    part = F.regexp_extract(s, CATALOGUE_DATE, group)
    return F.when(part == "", F.lit(default)).otherwise(part)


def _named_date(s: Column, date_format: str) -> Column:
    """The day that ``s`` names in a format such as ``month/day/year``, or null."""
    order = re.findall("year|month|day", date_format)
    pattern = "^" + re.sub("year|month|day", lambda m: DATE_PARTS[m[0]], date_format) + r"\z"
    day = [F.lpad(F.regexp_extract(s, pattern, order.index(p) + 1), n, "0")
           for p, n in (("year", 4), ("month", 2), ("day", 2))]
    return F.when(s.rlike(pattern), F.concat_ws("-", *day).try_cast("timestamp_ntz"))


def parse_catalogue_date(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Raw date text to ``timestamp_ntz``; unreadable or impossible values give null.

    Text that the standard forms don't cover is then read by the first of ``formats`` that fits
    and names a real day. A format joins the words year, month and day by separators.
    """
    s = F.col(c) if isinstance(c, str) else c
    canonical = F.concat(F.regexp_extract(s, CATALOGUE_DATE, 1), F.lit("-"),
                         _part_or(s, 2, "01"), F.lit("-"), _part_or(s, 3, "01"),
                         F.lit(" "), _part_or(s, 4, "00:00:00"))
    standard = F.when(s.rlike(CATALOGUE_DATE), canonical.try_cast("timestamp_ntz"))
    return F.coalesce(standard, *[_named_date(s, f) for f in formats])
