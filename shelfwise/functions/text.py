"""Text tidying with exact, documented character rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_initcap(c: Column | str) -> Column:
    """Upper-case a letter that starts the text or follows a space (U+0020).

    Every other letter is lower-cased. Tabs, hyphens and non-breaking spaces
    do not start a word: ``'hOME-care'`` gives ``'Home-care'``. This is
    Spark's ``initcap``.
    """
    return F.initcap(_col(c))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(_col(c))


def normalized_label(c: Column | str) -> Column:
    """Lower-case a label and strip surrounding blanks, so ``' CASH'`` is ``cash``."""
    return F.lower(F.regexp_replace(_col(c), "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", ""))
