"""Column expressions shared by the models (all built-in Spark functions)."""

from propledger.functions.columns import (
    date_prefix, format_stamp, load_stamp_text, month_start, parse_stamp,
    photo_url, registration_form_ok, strict_long, valid_long_text,
    valid_date_prefix)
