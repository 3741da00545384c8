"""Column expressions: label normalisation, date parsing, venue names, values.

All of them are built from Spark's own SQL functions, so they run inside the
JVM (no Python round trip) and compose into any projection.
"""

from paperlake.functions.dates import parse_catalogue_date
from paperlake.functions.labels import (
    collapse_whitespace,
    dedupe_array,
    normalize_label,
    normalize_labels,
    pluck_field,
    title_case,
)
from paperlake.functions.values import arxiv_problem, metric_number
from paperlake.functions.venues import strip_venue_suffix

__all__ = [
    "arxiv_problem",
    "collapse_whitespace",
    "dedupe_array",
    "metric_number",
    "normalize_label",
    "normalize_labels",
    "parse_catalogue_date",
    "pluck_field",
    "strip_venue_suffix",
    "title_case",
]
