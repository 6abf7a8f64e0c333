"""Joins of names that are spelled almost alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def names_within(names: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (name, known, distance) at most ``max_distance`` insertions, deletions and replacements apart.

    Both tables have distinct values in ``name`` and ``known``.  A known name is cut into one
    piece more than there may be edits, so at least one piece is left untouched in any name
    close enough, and not far from its place.  Pieces are joined as keys, and only names that
    share one are compared in full: no pair is missed, and no cross join is planned.
    """
    if max_distance < 0:
        raise ValueError(f"distance must not be negative, got {max_distance}")
    pieces = max_distance + 1

    def edge(length: str, piece: str) -> str:
        return f"{length} * {piece} div {pieces}"

    numbers = F.sequence(F.lit(0), F.lit(max_distance))
    cut = known.select("known", F.length("known").alias("size"), F.explode(numbers).alias("piece"))
    cut = cut.withColumn("part", F.expr(f"substring(known, cast({edge('size', 'piece')} + 1 as int), "
                                        f"cast({edge('size', '(piece + 1)')} - {edge('size', 'piece')} as int))"))
    sizes = F.sequence(F.greatest(F.length("name") - max_distance, F.lit(0)), F.length("name") + max_distance)
    probes = names.select("name", F.explode(sizes).alias("size")).select("*", F.explode(numbers).alias("piece"))
    probes = probes.withColumns({"_from": F.expr(edge("size", "piece")), "_to": F.expr(edge("size", "(piece + 1)"))})
    starts = F.sequence(F.greatest(F.col("_from") - max_distance, F.lit(0)), F.col("_from") + max_distance)
    probes = probes.withColumn("_start", F.explode(starts)).select(
        "name", "size", "piece", F.expr("substring(name, cast(_start + 1 as int), cast(_to - _from as int))").alias("part"))
    pairs = probes.distinct().join(cut, ["size", "piece", "part"]).select("name", "known").distinct()
    distance = F.levenshtein("name", "known")
    return pairs.withColumn("distance", distance).where(F.col("distance") <= max_distance)
