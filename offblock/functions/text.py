"""String expressions for parsing codes and multi-value fields."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, regexp_extract, replace, when


def null_if(text: Column, placeholder: str) -> Column:
    """Replace a missing-value placeholder with null."""
    return when(text != placeholder, text)


def count_token(text: Column, token: str) -> Column:
    """Count non-overlapping occurrences of a token; null for null input."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(token)))
    return (removed_bytes / len(token.encode())).cast("int")


def token_flag(text: Column, tokens: Sequence[str]) -> Column:
    """Return 1 if the text contains any of the tokens, else 0, including for null input."""
    return when(reduce(or_, map(text.contains, tokens)), 1).otherwise(0)


def extract_layer_height(sky_conditions: Column, cover_code: str) -> Column:
    """Extract the first matching cloud layer's height, e.g. 130 for SCT in 'SCT:04 130 SCT:04 180'."""
    digits = regexp_extract(
        sky_conditions, re.escape(cover_code) + ":[0-9]{1,2} ([0-9]{1,3})", 1
    )
    return when(sky_conditions.contains(cover_code), null_if(digits, "")).cast("int")
