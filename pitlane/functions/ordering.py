"""Sort helpers with the reports' NULL placement.

Reports sort NULLs last ascending and first descending, the reverse of
Spark's defaults, so every report sort names its NULL placement explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def sorted_structs(fields: list[Column], keys: list[Column]) -> Column:
    """Aggregate expression: ``fields`` as structs in ``keys`` order.

    ``collect_list`` keeps no order, so each element carries its sort key,
    the array is sorted, and the key is dropped again.  Keys sort ascending
    and must already encode any descending or NULL-placement rule.
    """
    element = F.struct(F.struct(*keys).alias("k"), F.struct(*fields).alias("v"))
    return F.transform(F.sort_array(F.collect_list(element)), lambda e: e["v"])
