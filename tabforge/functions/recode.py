"""Dictionary lookups as column expressions.

A dictionary becomes a literal ``map`` and a lookup is ``try_element_at``:
no join, no shuffle and no Python, and it stays inside generated code.
NULL inputs and values missing from the dictionary give NULL unless a
default is given.  Dictionaries here are small by nature (category codes);
data-sized lookups should be joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_literal(mapping: Mapping) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup(c: Column | str, mapping: Mapping, default=None, cast: str | None = None) -> Column:
    """Value of ``mapping[c]``; ``default`` (NULL if None) when unmapped or NULL."""
    out = F.try_element_at(map_literal(mapping), _col(c))
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    return out.cast(cast) if cast else out


def replace_exact(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; every other value passes through."""
    c = _col(c)
    return F.coalesce(F.try_element_at(map_literal(mapping), c), c)


def normalized_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text: folds spelling variants that differ only in case or padding."""
    return F.lower(F.trim(_col(c)))


def nan_to_null(c: Column | str) -> Column:
    """NULL where the value is NaN; other values unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
