"""Values of a grid response's value vector."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_fields(vector: Column) -> Column:
    """``array<map<string,string>>`` to ``array<double>``: each object's first field.

    The value field is known only by position, so the name is never used; a
    parsed JSON object keeps its fields in document order. A JSON null, or a
    first field that is not a number (such as a flag), gives a NULL element.
    An absent vector gives an empty array.
    """
    return _values(vector, lambda obj: F.get(F.map_values(obj), 0))


def named_fields(vector: Column, name: str) -> Column:
    """:func:`first_fields` for a value field known by name, wherever it stands; NULL in objects without it."""
    return _values(vector, lambda obj: F.try_element_at(obj, F.lit(name)))


def _values(vector: Column, field: Callable[[Column], Column]) -> Column:
    objects = F.coalesce(vector, F.array().cast("array<map<string,string>>"))
    return F.transform(objects, lambda obj: field(obj).try_cast("double"))
