"""Surrogate keys built from column values.

The key text is an MD5 over a length-prefixed encoding of each field, so two
rows get the same key exactly when every field is equal (a null matching only
a null): no separator inside a value can make two different rows collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "~"


def _field_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # A cast keeps wall time as it is; formatting would pass it through the session zone and merge hours there.
        text = col.cast("string")
        text = F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
    else:
        text = col.cast("string")
    return F.when(col.isNull(), F.lit(NULL_TOKEN)).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text))


def surrogate_key(df, columns: list[str]) -> Column:
    """MD5 key over ``columns`` of ``df``, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [_field_text(F.col(c), types[c]) for c in columns]
    return F.md5(F.concat_ws(",", *parts))
