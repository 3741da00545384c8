"""Venue names without their year and month suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The longest prefix that ends with a Unicode letter.
VENUE = r"(?s)^(.*\p{L})"


def strip_venue_suffix(c: Column | str) -> Column:
    """Cut everything after the last letter: 'CVPR 2020 6' -> 'CVPR', '2021' -> ''.

    Case, leading spaces and brackets before the last letter stay, so
    'ACL (WMT) 2021 8' gives 'ACL (WMT'. Null stays null. Applying it twice
    changes nothing.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(s, VENUE, 1)
