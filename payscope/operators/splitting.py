"""Exact-size train, test and fold assignments that do not depend on partitioning.

Rows are ordered deterministically by the MD5 of the seed and their `job_id` (or `row_key`), then
by content. A split is defined by cut points in that order. Instead of sorting the table, we find
the hash at each cut point by counting rows under progressively longer hash prefixes. Each row's
hash is then compared with the cut points, so no rows are shuffled, regardless of stratum size.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import string_array
from payscope.operators.cleaning import row_key
from payscope.operators.joins import join_lookup
from payscope.operators.ranking import running_counts
from payscope.runtime import collect_bounded, stage
from payscope.schema import POSTING_COLUMNS, require_columns
from payscope.settings import DEFAULTS, Split

# A row's sample key (`draw`) is the first 60 bits of its hash. The first counting pass reads 8 bits
# and each later pass 12 more, so four passes isolate one posting among 10^13.
_DRAW_BITS, _FIRST_BITS, _MORE_BITS = 60, 8, 12
_MAX_BUCKETS = 500_000

# Maps stratum sizes to the number of rows preceding each cut point in each stratum.
CutPlanner = Callable[[Mapping[str, int]], dict[str, list[int]]]


def with_sample_key(rows: DataFrame, split: Split = DEFAULTS.split) -> DataFrame:
    """Add the seeded sample key `draw` to deduplicated postings and materialize them for splitting."""
    return stage(rows.withColumn("draw", _sample_key(split)))


def split_train_test(
    rows: DataFrame, postings: DataFrame, split: Split = DEFAULTS.split
) -> DataFrame:
    """Add `split`: 'test' for each stratum's first rows, in proportion to its size, else 'train'.

    `rows` must come from `with_sample_key`. `postings` holds the full source rows, which are read
    only if a cut point falls between distinct rows with the same `job_id`.
    """
    stratum = F.lit("")
    if split.stratify is not None:
        require_columns(rows, [split.stratify])
        # Null maps to the empty string, which differs from every prefixed value and sorts first.
        stratum = F.coalesce(
            F.concat(F.lit("="), F.col(split.stratify).cast("string")), stratum
        )

    def plan_cuts(sizes: Mapping[str, int]) -> dict[str, list[int]]:
        return {
            name: [quota]
            for name, quota in allocate_test_counts(sizes, split.test_share).items()
        }

    assigned = _assign_ranges(
        rows.withColumn("_stratum", stratum), postings, split, plan_cuts
    )
    split_label = F.when(F.col("_run") == 0, "test").otherwise("train")
    return assigned.withColumn("split", split_label).drop("_run")


def assign_folds(
    rows: DataFrame, postings: DataFrame, split: Split = DEFAULTS.split
) -> DataFrame:
    """Add `fold` as contiguous ranges of the seeded order. Earlier folds may get one extra row."""
    n_folds = split.folds

    def plan_cuts(sizes: Mapping[str, int]) -> dict[str, list[int]]:
        return {
            name: list(
                accumulate(
                    n // n_folds + (fold < n % n_folds) for fold in range(n_folds - 1)
                )
            )
            for name, n in sizes.items()
        }

    assigned = _assign_ranges(
        rows.withColumn("_stratum", F.lit("")), postings, split, plan_cuts
    )
    return assigned.withColumnRenamed("_run", "fold")


def allocate_test_counts(
    sizes: Mapping[str, int], test_share: Fraction
) -> dict[str, int]:
    """Allocate ceil(test_share * n) rows by the largest remainder method, breaking ties by name."""
    total = sum(sizes.values())
    n_test = -(-total * test_share.numerator // test_share.denominator)
    quotas = {name: size * n_test // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sizes[name] * n_test % total), name)
    )
    for name in by_remainder[: n_test - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def _seeded_hash(split: Split) -> Column:
    hash_cols = ["job_id"] if split.by_job else ["row_key.high", "row_key.low"]
    return F.md5(F.concat_ws(":", F.lit(split.seed), *hash_cols))


def _sample_key(split: Split) -> Column:
    return F.conv(F.substring(_seeded_hash(split), 1, _DRAW_BITS // 4), 16, 10).cast(
        "long"
    )


@dataclass
class _Cut:
    """A cut point `offset` rows into a bucket of `size` rows whose key range begins at `start`."""

    stratum: str
    offset: int
    start: int = 0
    size: int = 0

    def narrow(self, buckets: Sequence[tuple[int, int]]) -> None:
        """Narrow to the sub-bucket that contains this cut point. `buckets` must be sorted."""
        for start, size in buckets:
            if start >= self.start:
                if self.offset < size:
                    self.start, self.size = start, size
                    return
                self.offset -= size
        self.start = 1 << _DRAW_BITS


def _assign_ranges(
    rows: DataFrame, postings: DataFrame, split: Split, plan_cuts: CutPlanner
) -> DataFrame:
    """Replace `_stratum` with `_run`, the number of cut points preceding the row in its stratum."""
    cuts = _locate_cuts(rows, plan_cuts)
    starts = _stratum_cut_values(cuts, lambda cut: cut.start)
    cut_indices = range(sum(cut.stratum == cuts[0].stratum for cut in cuts))
    sample_key = F.col("draw")
    past_cut_flags = [sample_key >= F.get(starts, i) for i in cut_indices]

    tied_keys = [cut.start for cut in cuts if cut.offset]
    if tied_keys:
        tie_ranks = _rank_tied_rows(rows, postings, split, tied_keys)
        rows = join_lookup(rows, tie_ranks, ["row_key"], "left")
        offsets = _stratum_cut_values(cuts, lambda cut: cut.offset)
        tie_rank = F.zeroifnull("_version")
        past_cut_flags = [
            F.array(sample_key, tie_rank)
            >= F.array(F.get(starts, i), F.get(offsets, i))
            for i in cut_indices
        ]
    range_index = sum((flag.cast("int") for flag in past_cut_flags), F.lit(0))
    assigned = rows.withColumn("_run", range_index).drop("_stratum", "_version")
    return stage(assigned) if tied_keys else assigned


def _locate_cuts(rows: DataFrame, plan_cuts: CutPlanner) -> list[_Cut]:
    """Refine each cut point until it is at the start of its bucket or the bucket spans one key."""
    low_bits = _DRAW_BITS - _FIRST_BITS
    buckets = _count_buckets(rows, low_bits)
    sizes = {
        name: sum(size for _, size in stratum_buckets)
        for name, stratum_buckets in buckets.items()
    }
    cuts = [
        _Cut(name, offset)
        for name, offsets in plan_cuts(sizes).items()
        for offset in offsets
    ]
    pending = cuts
    while True:
        for cut in pending:
            cut.narrow(buckets[cut.stratum])
        pending = [cut for cut in pending if cut.offset]
        if not pending or not low_bits:
            return cuts
        in_cut_bucket = F.array_contains(
            _stratum_cut_values(pending, lambda cut: cut.start), _bucket_start(low_bits)
        )
        all_buckets_small = all(cut.size <= 1 << _MORE_BITS for cut in pending)
        low_bits = 0 if all_buckets_small else max(0, low_bits - _MORE_BITS)
        buckets = _count_buckets(rows.filter(in_cut_bucket), low_bits)


def _bucket_start(low_bits: int) -> Column:
    """Return the start of a row's bucket: its sample key with the last `low_bits` bits cleared."""
    return F.shiftleft(F.shiftright("draw", low_bits), low_bits)


def _count_buckets(rows: DataFrame, low_bits: int) -> dict[str, list[tuple[int, int]]]:
    """Collect each stratum's buckets as sorted (start, size) pairs."""
    counts = rows.groupBy("_stratum", _bucket_start(low_bits)).count()
    buckets = defaultdict(list)
    for name, start, size in sorted(
        collect_bounded(counts, _MAX_BUCKETS, "buckets of strata")
    ):
        buckets[name].append((start, size))
    return buckets


def _stratum_cut_values(
    cuts: Sequence[_Cut], get_value: Callable[[_Cut], int]
) -> Column:
    """Build an array column of `get_value(cut)` for each cut point in the row's stratum."""
    values_by_stratum = defaultdict(list)
    for cut in cuts:
        values_by_stratum[cut.stratum].append(get_value(cut))
    arrays = F.lit(list(values_by_stratum.values())).cast("array<array<bigint>>")
    return F.map_from_arrays(string_array(list(values_by_stratum)), arrays)[
        F.col("_stratum")
    ]


def _rank_tied_rows(
    rows: DataFrame, postings: DataFrame, split: Split, sample_keys: Sequence[int]
) -> DataFrame:
    """Rank the rows tied on each of the given sample keys by content, from 0 in each stratum.

    Their content is fetched by `job_id`, which unlike a hash lets the scan skip row groups.
    """
    tied_rows = rows.filter(F.col("draw").isin(*sample_keys))
    jobs = collect_bounded(
        tied_rows.select("job_id").distinct(), _MAX_BUCKETS, "jobs at cuts"
    )
    job_ids = [job_id for (job_id,) in jobs if job_id is not None]
    candidates = postings.filter(
        F.col("job_id").isin(*job_ids) | F.col("job_id").isNull()
    )
    keyed = candidates.select(*POSTING_COLUMNS, row_key().alias("row_key"))
    tied_postings = join_lookup(
        keyed, tied_rows.select("row_key", "_stratum", "draw"), ["row_key"]
    )
    deduplicated = tied_postings.distinct().withColumns(
        {"digest": _seeded_hash(split), "n": F.lit(1)}
    )
    ranked = running_counts(
        deduplicated, ["_stratum", "draw"], ["digest", *POSTING_COLUMNS]
    )
    return ranked.select("row_key", F.col("before").alias("_version"))
