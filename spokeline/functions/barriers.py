"""Keep expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """``df`` with ``expr`` added as column ``name``, computed once per row.

    The value comes out of a one-element generator. The optimizer inlines
    plain projected expressions into later filters (and so may evaluate a
    parse once per reference); a generator's output cannot be pushed below
    it, so an expensive expression such as parsing a document or a CSV line
    runs exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
