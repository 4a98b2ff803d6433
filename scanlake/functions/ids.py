"""Scan identifiers: normalisation and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scan identifier pattern in file names: project prefix, 7-digit subject, session.
SCAN_ID_PATTERN = r"NSC1_[0-9]{7}_MR[0-9]+"


def norm_id(c) -> Column:
    """Upper-case and trim a scan identifier."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def subject_of(scan_id) -> Column:
    """The identifier up to its second underscore."""
    c = F.col(scan_id) if isinstance(scan_id, str) else scan_id
    return F.regexp_extract(c, r"^([^_]*_[^_]*)", 1)


def session_of(scan_id) -> Column:
    """The integer after 'MR'."""
    c = F.col(scan_id) if isinstance(scan_id, str) else scan_id
    return F.regexp_extract(c, r"MR([0-9]+)", 1).cast("int")


def first_scan_id(text) -> Column:
    """First scan identifier in a text, case-insensitive, upper-cased; null if none."""
    c = F.col(text) if isinstance(text, str) else text
    m = F.regexp_extract(F.upper(c), f"({SCAN_ID_PATTERN})", 1)
    return F.when(m != "", m)


def last_segment(path) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(c, "/"), -1)
