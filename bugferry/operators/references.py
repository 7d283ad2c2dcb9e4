"""Pointing bug references in texts at new issue numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def relinked(split: DataFrame, keys: Sequence[str], targets: DataFrame) -> DataFrame:
    """``keys``, ``text`` and ``changed`` (how many references changed) of each text in ``split``.

    ``split`` holds one row per text, with ``parts``: plain text and referred ids in turn, as a
    split at marks around the ids gives them. ``targets`` (source, target) names the new number of
    an id. Other ids stay, and a new number is never looked up again. Both inputs are read more
    than once, so pass stored tables; a join with a stored table can also split an id that very
    many texts refer to. Only ids take part in that join.
    """
    ids = F.array_distinct(F.filter("parts", lambda part, i: i % 2 == 1))
    found = (
        split.select(*keys, F.explode(ids).alias("_referred"))
        .join(targets, F.col("_referred") == F.col("source"))
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("_referred", F.col("target").cast("string")))).alias("known"))
    )

    def new(part, i):
        return F.when(i % 2 == 1, F.coalesce(F.try_element_at("known", part), part)).otherwise(part)

    changed = F.filter("parts", lambda part, i: (i % 2 == 1) & F.map_contains_key("known", part))
    return split.join(found, list(keys), "left").select(
        *keys,
        F.array_join(F.when(F.col("known").isNull(), F.col("parts")).otherwise(F.transform("parts", new)), "").alias("text"),
        F.when(F.col("known").isNull(), 0).otherwise(F.size(changed)).cast("bigint").alias("changed"),
    )
