"""Operations on half-open intervals in a document, using window sweeps to avoid pairwise joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_overlaps(
    spans: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Merge spans with the same keys that overlap in both `[start, end)` and their source range."""
    spans = spans.withColumn("run", _overlap_group_id("start", "end", keys))
    spans = spans.withColumn(
        "part", _overlap_group_id("source_start", "source_end", [*keys, "run"])
    )
    merged = spans.groupBy(*keys, "run", "part").agg(
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("end", "source_end")),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return merged.drop("run", "part")


def union_spans(spans: DataFrame) -> DataFrame:
    """Merge the overlapping spans of each `doc_id` into disjoint `[start, end)` intervals."""
    grouped_spans = spans.withColumn(
        "run", _overlap_group_id("start", "end", ["doc_id"])
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return grouped_spans.groupBy("doc_id", "run").agg(*bounds).drop("run")


def filter_uncovered_spans(spans: DataFrame, covering_spans: DataFrame) -> DataFrame:
    """Return the spans not fully contained in any covering span with the same `doc_id`."""
    covering_spans = covering_spans.select(
        "doc_id", "start", F.col("end").alias("covers_until")
    )
    max_covered_end = F.max("covers_until").over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    combined = spans.unionByName(covering_spans, allowMissingColumns=True).withColumn(
        "reached", max_covered_end
    )
    return combined.filter(F.col("end") > F.zeroifnull("reached")).select(spans.columns)


def _overlap_group_id(start_col: str, end_col: str, keys: Sequence[str]) -> Column:
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.count_if(F.col(start_col) >= max_previous_end).over(window)
