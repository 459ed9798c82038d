"""Skip-pair generation and the moments behind collocation statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DISTANCE = 4


def skip_pair_array(tokens: Column, max_distance: int = MAX_DISTANCE, signed: bool = False) -> Column:
    """All ordered token pairs 1..max_distance apart, as an array of
    ``struct<w1, w2, distance>``.

    For each distance d the pairs are ``zip(tokens[:-d], tokens[d:])``; one
    array per post keeps generation inside a single Generate node with no
    shuffle.  With ``signed`` each pair is followed by its reverse with
    distance ``-d``.
    """
    n = F.size(tokens)

    def at_distance(d: Column) -> Column:
        length = F.greatest(n - d, F.lit(0))
        head = F.slice(tokens, F.lit(1), length)
        tail = F.slice(tokens, d + 1, length)
        if not signed:
            return F.zip_with(head, tail, lambda a, b: F.struct(a.alias("w1"), b.alias("w2"), d.alias("distance")))
        both = F.zip_with(
            head,
            tail,
            lambda a, b: F.array(
                F.struct(a.alias("w1"), b.alias("w2"), d.alias("distance")),
                F.struct(b.alias("w1"), a.alias("w2"), (-d).alias("distance")),
            ),
        )
        return F.flatten(both)

    distances = F.array(*[F.lit(d) for d in range(1, max_distance + 1)])
    return F.flatten(F.transform(distances, at_distance))
