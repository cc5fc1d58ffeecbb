"""List text as stored in the raw tables, e.g. ``['machine', 'grinder']``.

Parsing is done with native regular expressions so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
# A list: brackets around zero or more single- or double-quoted items,
# separated by commas, with optional white space around items and commas.  The
# repeated part is possessive: it never backtracks, so long lists need no stack.
LIST_PATTERN = r"^\[\s*(?:" + _QUOTED + r"(?:\s*,\s*" + _QUOTED + r")*+)?\s*\]\z"
# One quoted item: the opening quote, the shortest text up to the same quote.
ITEM_PATTERN = r"""(['"])([\s\S]*?)\1"""
# A bare name such as ``dripper``: letters, digits and underscores only.
BARE_WORD_PATTERN = r"^[A-Za-z0-9_]+\z"


def is_list_text(text: Column) -> Column:
    """True when the text is a list literal; NULL for NULL text."""
    return text.rlike(LIST_PATTERN)


def is_bare_word(text: Column) -> Column:
    return text.rlike(BARE_WORD_PATTERN)


def list_items(text: Column) -> Column:
    """The quoted items of a list literal in written order, else NULL.

    Case, inner spaces and repeats are kept exactly as written.
    """
    return F.when(is_list_text(text), _quoted_items(text))


def _quoted_items(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ITEM_PATTERN), 2)


def items_or_bare_word(text: Column) -> Column:
    """A list's items, or a bare name as a one-item list, else NULL."""
    return F.when(is_list_text(text), _quoted_items(text)).when(is_bare_word(text), F.array(text))


def equipment_set(text: Column) -> Column:
    """Equipment as a set: distinct items sorted by code point, else NULL.

    A bare name is a one-item set; NULL and malformed text give NULL, which
    matches nothing downstream.
    """
    return F.sort_array(F.array_distinct(items_or_bare_word(text)))


def set_key(items: Column) -> Column:
    """An exact, hashable text key for a sorted set of items."""
    return F.to_json(items)
