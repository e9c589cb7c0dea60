"""Helpers over raw JSON text, all built-in Spark expressions.

A landed document is readable when it is exactly one JSON array or object,
surrounding white space allowed.  A repeated key keeps its last value; text
after the value, truncation, a bare scalar, single quotes and ``NaN`` make it
unreadable.  The document is parsed as the first of two elements of an array, so
text after its value, which a plain ``from_json`` would silently ignore, breaks
the array or lengthens it.

Missing and null keys differ for some feeds.  ``from_json`` cannot tell them
apart, so presence is read from ``json_object_keys`` over the raw text of each
object, which is obtained by parsing its parent with string-typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPENS_CONTAINER = r"^[ \t\r\n]*[\[{]"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the landed document"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_document(body: Column | str) -> Column:
    """True when the text is exactly one JSON array or object; null for null."""
    text = _col(body)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    whole = (F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(2)) == _END)
    return F.when(text.isNotNull(), text.rlike(_OPENS_CONTAINER) & F.coalesce(whole, F.lit(False)))


def is_array_text(body: Column | str) -> Column:
    """True when the text starts like a JSON array; null for null."""
    return _col(body).rlike(r"^[ \t\r\n]*\[")


def object_keys(text: Column | str) -> Column:
    """Top-level keys of a JSON object text (null when not an object)."""
    return F.json_object_keys(_col(text))


def raw_field(text: Column | str, field: str) -> Column:
    """The raw JSON text of one field of an object (null when absent or null)."""
    return F.from_json(_col(text), f"`{field}` string")[field]


def raw_array(text: Column | str, field: str | None = None) -> Column:
    """The elements of a JSON array as raw texts.

    With ``field`` the array is that field of an object; without, the text is
    the array itself.  JSON null elements stay null."""
    if field is None:
        return F.from_json(_col(text), "array<string>")
    return F.from_json(_col(text), f"`{field}` array<string>")[field]
