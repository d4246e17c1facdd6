"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text form of a load stamp: wall-clock time to the second.
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: Register form of a registration number: R, six digits, one capital letter.
REGISTRATION_PATTERN = r"\AR[0-9]{6}[A-Z]\z"

#: A decimal integer as text: optional sign and at least one digit.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

#: A calendar date written as ``yyyy-MM-dd``.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c) -> Column:
    """Calendar date written in the first ten characters (``yyyy-MM-dd``).

    Under ANSI mode an unreadable date fails the job, as the staging models
    require; NULL stays NULL.
    """
    return F.to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def valid_date_prefix(c) -> Column:
    """True when the first ten characters are a real ``yyyy-MM-dd`` date."""
    prefix = F.substring(_col(c), 1, 10)
    return prefix.rlike(DATE_PATTERN) & F.try_to_date(prefix, "yyyy-MM-dd").isNotNull()


def parse_stamp(c) -> Column:
    """Load stamp text (with its trailing space) as a zone-less timestamp."""
    return F.to_timestamp_ntz(F.trim(_col(c)), F.lit(STAMP_FORMAT))


def format_stamp(ts) -> Column:
    """Timestamp as stamp text, without the trailing space."""
    return F.date_format(_col(ts), STAMP_FORMAT)


def load_stamp_text(ts) -> Column:
    """Stamp text as the raw tables hold it: ``yyyy-MM-dd HH:mm:ss`` plus a space."""
    return F.concat(format_stamp(ts), F.lit(" "))


def photo_url(prefix: str, agent_id) -> Column:
    """Profile photo link; NULL when the id is NULL (``concat`` propagates it)."""
    return F.concat(F.lit(prefix), _col(agent_id), F.lit("/photo"))


def strict_long(c) -> Column:
    """Integer text as a long; fails the job on text that is not an integer."""
    return _col(c).cast("long")


def valid_long_text(c) -> Column:
    """True when the text is an optionally signed integer that fits 64 bits."""
    return _col(c).rlike(INTEGER_PATTERN) & _col(c).try_cast("long").isNotNull()


def registration_form_ok(c) -> Column:
    return _col(c).rlike(REGISTRATION_PATTERN)


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")
