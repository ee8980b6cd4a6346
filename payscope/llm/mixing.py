"""Mix sources to target weights using systematic sampling (Madow 1949).

A cumulative sum of expected copy counts assigns each document of a source an interval. The
intervals are shifted by one random offset, and a document is sampled once per integer in its
interval, so its copy count is its expectation rounded down or up. Because documents are sorted by
size, the sampled word count differs from the source's target by at most its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.documents import (
    nest_input_rows,
    document_id,
    unnest_input_rows,
    word_count,
)
from payscope.llm.ordering import Ranges, with_prefix_sums
from payscope.operators.joins import null_safe_join
from payscope.runtime import collect_bounded, create_local_df, scratch_tables

MAX_SOURCES = 100_000
WORDS_PER_RANGE = 500_000

# Fixed-point scale for expected copy counts. Integer sums give every task identical boundaries.
_COPY_SCALE = 2**24

# Fixed overhead added to each row's word count when sizing ranges.
_ROW_OVERHEAD_WORDS = 16

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. `weights` is a mapping by source, or a sequence cycled over the
    sources in code point order with null last. Sources without a weight are excluded.

    The total budget is `volume` times the input word count. Each source is capped at `max_epochs`
    times its own word count, and any excess is redistributed among the others.
    """

    weights: Mapping[Source, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the target word count for each source, given the source sizes."""
        weights = self._weights(sizes)
        targets = dict.fromkeys(sizes, Fraction(0))
        budget = Fraction(self.volume) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Sources reach their cap in this order, so one pass redistributes all the excess.
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            max_words = Fraction(self.max_epochs * sizes[source])
            targets[source] = min(
                budget * weights[source] / remaining_weight, max_words
            )
            budget = budget - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets

    def _weights(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        weights = self.weights
        if not isinstance(weights, Mapping):
            sorted_sources = sorted(
                sizes, key=lambda source: (source is None, source or "")
            )
            weights = dict(zip(sorted_sources, cycle(weights)))
        return {
            source: Fraction(weights[source])
            for source in sizes
            if weights.get(source, 0) > 0
        }


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies` per row.

    Null is treated as its own source, and a null text has zero words. A source with no words gets
    no copies. Duplicate rows are sampled individually, and ties in size are broken by id, then text
    hash. The same rows and seed give the same sample regardless of partitioning. Other columns are
    ignored.
    """
    sampled = _sample_copy_counts(documents.select("doc_id", "text", "source"), config)
    return sampled.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row according to its copy count in `plan_mix`, preserving all columns."""
    sampled = _sample_copy_counts(documents, config)
    return unnest_input_rows(
        sampled.select("document", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _sample_copy_counts(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = word_count().alias("size")
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = nest_input_rows(
        documents, document_id(), F.col("source").cast("string"), size, text_hash
    )
    with scratch_tables(documents.sparkSession) as store:
        metadata = store(rows.drop("document"))
        rates = F.broadcast(_compute_sampling_rates(metadata, config))
        sort_key = F.struct("size", "doc_id", "text_hash")
        ranges = Ranges.of(
            metadata, sort_key, WORDS_PER_RANGE, F.col("size") + _ROW_OVERHEAD_WORDS
        )
        rows, metadata = (
            null_safe_join(df, rates, ["source"], "inner") for df in (rows, metadata)
        )
        cumulative = with_prefix_sums(rows, "expected", ranges, ["source"], metadata)
    offset = F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.lit(_COPY_SCALE))
    remainder = (F.col("before") + offset) % _COPY_SCALE
    return cumulative.withColumn(
        "copies", ((remainder + F.col("expected")) / _COPY_SCALE).cast("int")
    )


def _compute_sampling_rates(metadata: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target word count and expected copies per document."""
    totals = metadata.groupBy("source").agg(F.sum("size"))
    sizes = dict(collect_bounded(totals, MAX_SOURCES, "sources"))
    rates = [
        (
            source,
            sizes[source],
            float(target),
            round(target * _COPY_SCALE / max(sizes[source], 1)),
        )
        for source, target in config.targets(sizes).items()
    ]
    schema = "source string, source_size long, target double, expected long"
    return create_local_df(metadata.sparkSession, rates, schema)
