"""Text expressions: blanks, byte widths, id parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-white-space text becomes NULL; other text is kept as is."""
    x = _col(c)
    return F.when(~x.rlike(r"^\s*$"), x)


def truncate_to_width(c: Column | str, width: int) -> Column:
    """Longest prefix whose UTF-8 form has at most ``width`` bytes.

    A UTF-8 character is at most four bytes, so the answer is the first of
    the byte prefixes of length width, width-1, width-2, width-3 that is
    valid UTF-8.
    """
    x = _col(c)
    raw = F.encode(x, "UTF-8")
    cuts = [
        F.try_validate_utf8(F.substring(raw, 1, n).cast("string"))
        for n in range(width, max(width - 4, 0), -1)
    ]
    return F.when(x.isNull() | (F.octet_length(x) <= width), x).otherwise(F.coalesce(*cuts, F.lit("")))


def parse_user_id(c: Column | str) -> Column:
    """User id text, trimmed, as INT when it is all digits, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def split_part_text(c: Column | str, delimiter: str, index: int) -> Column:
    """The ``index``-th (1-based) piece of text split on a literal delimiter."""
    return F.split_part(_col(c), F.lit(delimiter), F.lit(index))
