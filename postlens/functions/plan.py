"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so derived columns are computed once.

    Catalyst pushes a filter through projections by substituting each alias
    with its expression; a filter on a decoded field would then parse every
    record's JSON a second time.  Columns produced by a generator cannot be
    substituted, so filters stop here and the decoding below runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
