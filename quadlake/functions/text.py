"""Extract IDs and values from text, URLs and scripts. Invalid input yields null, never an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_id(text: Column) -> Column:
    """Parse a string consisting solely of 1 to 18 ASCII digits as a bigint."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def signed_integer(text: Column, max_digits: int | None = None) -> Column:
    """Parse ASCII digits as a bigint, allowing an optional sign and surrounding spaces."""
    pattern = rf"\A *[+-]?[0-9]{{1,{max_digits or ''}}} *\z"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def substring_after_last(text: Column, separator: str) -> Column:
    """Return the substring after the last ``separator``, or the whole string if there is none."""
    return F.substring_index(text, separator, -1)


def last_path_segment(url: Column) -> Column:
    """Return the last segment of a URL's path, ignoring the query string."""
    return substring_after_last(F.substring_index(url, "?", 1), "/")


def extract_segment_after(url: Column, marker: str) -> Column:
    """Extract the text after the first ``marker`` up to the next slash; empty if not found."""
    return F.regexp_extract(url, f"{re.escape(marker)}([^/]*)", 1)


def extract_script_value(script: Column, key: str) -> Column:
    """Extract the last quoted string from the first line with two double quotes after ``key``.

    Only line feeds terminate a line. Matching starts only at the first ``key`` on each line,
    which keeps the search linear in minified scripts that repeat the key.
    """
    pattern = rf'(?md)^(?>.*?{re.escape(key)}).*"([^"\n]*+)"'
    return F.get(F.regexp_extract_all(script, F.lit(pattern), 1), 0)
