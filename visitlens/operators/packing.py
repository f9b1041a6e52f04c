"""Whole rows on their way through a shuffle.

A row of some seventy short texts takes more room for the places of its texts
than for many of the texts. One JSON array of them all is a good third smaller
in a shuffle, and far smaller in the memory of a sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS = "_texts"


def packed(rows: DataFrame, keep: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(rows)`` for a step that moves whole rows but reads only the columns of ``keep``.

    All other text columns go through it as one and come out unchanged, NULLs
    included. The result has the columns of ``rows``.
    """
    texts = [f.name for f in rows.schema if f.dataType.simpleString() == "string" and f.name not in keep]
    others = [F.col(f"`{c}`") for c in rows.columns if c not in texts]
    done = step(rows.select(*others, F.to_json(F.array(*[F.col(f"`{c}`") for c in texts])).alias(TEXTS)))
    apart = done.withColumn(TEXTS, F.from_json(TEXTS, "array<string>", {"mode": "FAILFAST"}))
    place = {c: i for i, c in enumerate(texts)}
    return apart.select(*[F.col(TEXTS)[place[c]].alias(c) if c in place else F.col(f"`{c}`") for c in rows.columns])
