"""Bounded samples of labelled texts, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_label: int, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[dict[object, list[str]], dict[object, int]]:
    """About ``max_per_label`` whole texts of each label, and how many rows each label has in all.

    ``labels`` has ``key`` (an identifier in ``docs``) and ``label``; rows
    with a null in either are left out.  A hash of the identifier decides, so
    the sample is the same each time.  Only the chosen identifiers, whose number
    is bounded, are sent to the tasks that read the texts.
    """
    labels = labels.select(F.col("key").cast("long"), "label").dropna()
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not sizes:
        return {}, {}
    scale = 1_000_000_000
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(scale, scale * max_per_label // n))])
    chosen = labels.filter(F.pmod(F.xxhash64("key"), F.lit(scale)) < share[F.col("label")]).distinct()
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("key"), F.col(f"`{text_column}`").alias("text")).filter("text is not null")
    rows = texts.join(F.broadcast(chosen), "key").select("label", "text", F.xxhash64("key", "text").alias("order")).collect()
    found: dict[object, list[str]] = {}
    for row in sorted(rows, key=lambda r: r["order"]):
        found.setdefault(row["label"], []).append(row["text"])
    return found, sizes
