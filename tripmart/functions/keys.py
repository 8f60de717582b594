"""Hashed surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands for NULL inside a surrogate key.  It must equal the token
#: of the key macro the star schema was first built with, or keys change.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def timestamp_text(ts) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a wall-clock time (zone independent)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("timestamp_ntz").cast("string")


def _key_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_KEY_TOKEN))


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the values' text joined by ``-``; NULL becomes a token.

    Ids must be integers (cast them to long first): the text of a double differs
    between engines.  Timestamps print as ``YYYY-MM-DD HH:MM:SS``.
    """
    parts = [_key_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
