"""Tokenization and token normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions treat only space, tab, LF, VT, FF and CR as whitespace.
TOKEN_PATTERN = r"\S+"


def tokens(text: Column | str) -> Column:
    """Split text on ASCII whitespace into non-empty, unnormalized tokens. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def normalize_token(token: Column | str) -> Column:
    """Lowercase the token and strip leading and trailing ASCII punctuation. Accents are preserved."""
    return F.lower(F.btrim(token, F.lit(string.punctuation)))
