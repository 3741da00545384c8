"""Label normalisation for tasks, authors, languages, variants and collections.

A label is lower-cased, then the first letter of every maximal run of cased
letters is upper-cased (title case where any uncased character, such as a
digit, hyphen or apostrophe, starts a new word), then trimmed with every run
of Unicode white space collapsed to one space. Lists drop null elements and
duplicates that appear after normalising; their order is sorted so that it is
repeatable.

Spark's ``initcap`` only starts words after spaces ("Text-to-image", "3d"), so
the title case here cuts the string into runs of cased and uncased characters
and capitalises the head of each run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions. CASED_RUNS splits a string into alternating runs of
# cased letters (lower, upper, title case) and everything else; SPACE matches a
# run of the characters Python's str.split() treats as white space.
CASED_RUNS = (r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"
              r"|[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+")
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Lower-case, then capitalise the first letter of each run of cased letters."""
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(CASED_RUNS), 0)
    heads = F.transform(runs, lambda r: F.concat(F.initcap(F.substring(r, 1, 1)),
                                                 F.substring(r, 2, 1 << 30)))
    return F.array_join(heads, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Trim and turn each run of Unicode white space into one space."""
    return F.trim(F.regexp_replace(_col(c), SPACE, " "))


def normalize_label(c: Column | str) -> Column:
    """One label: title case, then white space collapsed. Null stays null."""
    return collapse_whitespace(title_case(c))


def dedupe_array(c: Column | str) -> Column:
    """Distinct elements of a list in sorted order."""
    return F.array_sort(F.array_distinct(_col(c)))


def normalize_labels(c: Column | str) -> Column:
    """Normalise every non-null element of a list and drop duplicates.

    A null list stays null; an empty list stays empty; blank labels become ''.
    """
    cleaned = F.transform(F.filter(_col(c), lambda x: x.isNotNull()), normalize_label)
    return dedupe_array(cleaned)


def pluck_field(c: Column | str, field: str) -> Column:
    """List of records to the list of one field's values (null records and values dropped)."""
    values = F.transform(F.filter(_col(c), lambda x: x.isNotNull()), lambda x: x.getField(field))
    return F.filter(values, lambda v: v.isNotNull())
