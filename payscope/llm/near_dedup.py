"""Near-duplicate detection using LSH on min-max signatures, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The rest are bucketed by band. Buckets with the same smallest id, their pivot, form one candidate
   group, so two documents that share thirty bands are still compared only about once.
3. Each task receives the full shingle sets of a candidate group and returns a spanning forest of
   its verified matches. Candidate pairs are never materialized.
4. A group too large for one task is hash-partitioned into blocks that each include the pivot.
   Blocks are then compared with each other only for documents that are not yet connected and could
   still match, so neither a huge duplicate cluster nor shared boilerplate causes quadratic work.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.batches import map_text_batches, lengths_to_offsets
from payscope.llm.components import connected_components
from payscope.llm.documents import nest_input_rows, document_id, unnest_input_rows
from payscope.llm.min_max_hash import (
    BAND_PERMUTATIONS,
    band_keys,
    required_band_count,
    compute_signature,
)
from payscope.llm.shingles import permutation_multipliers, shingle_hashes, sorted_unique
from payscope.operators.joins import join_materialized_lookup
from payscope.runtime import Materializer, scratch_tables, stage

# Target load per block. A document's load is its shingle count plus a fixed overhead, which also
# bounds the number of documents in a block.
BLOCK_LOAD = 2**19
_DOCUMENT_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents match when the Jaccard similarity of their word shingles reaches `threshold`.

    There are no false positives. The band count is chosen so that a pair exactly at the threshold
    is missed with a probability of about `miss_chance`, and more similar pairs far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1:
            raise ValueError("threshold must be from 0.5 to 1")


def find_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when it
    equals `doc_id`. Texts are not truncated; one that is null or has no words matches nothing.
    Duplicate rows give duplicate results, rows that share an id count as one document, and rows
    with a null id skip matching and are kept. Other columns are ignored, and empty input gives
    empty output.
    """
    shingle_counts, components = _cluster_documents(documents, rule)
    component_id = F.coalesce("component_id", "doc_id")
    return join_materialized_lookup(
        shingle_counts, components, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` keeps, with all columns and one row per id."""
    shingle_counts, components = _cluster_documents(documents, rule)
    retained = join_materialized_lookup(
        nest_input_rows(documents, document_id()),
        components[["doc_id"]],
        ["doc_id"],
        "anti",
    )
    duplicate_ids = stage(
        shingle_counts.dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")[["doc_id"]]
    )
    if duplicate_ids.isEmpty():
        return unnest_input_rows(retained)
    canonical_row = F.min_by("document", F.xxhash64(F.to_json("document"))).alias(
        "document"
    )
    deduplicated = (
        join_materialized_lookup(retained, duplicate_ids, ["doc_id"], "semi")
        .groupBy("doc_id")
        .agg(canonical_row)
    )
    return unnest_input_rows(
        join_materialized_lookup(
            retained, duplicate_ids, ["doc_id"], "anti"
        ).unionByName(deduplicated)
    )


def _cluster_documents(
    documents: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return per-row shingle counts and component labels, omitting each component's smallest id."""
    texts = documents.select(document_id(), "text")
    with scratch_tables(documents.sparkSession) as store:
        sketches = store(_compute_sketches(texts, rule))
        exact_edges, candidates = _build_candidate_groups(sketches, store)
        candidate_ids = store(candidates.select("doc_id").distinct())
        sets = store(
            _build_shingle_sets(
                join_materialized_lookup(texts, candidate_ids, ["doc_id"], "semi"), rule
            )
        )

        large_groups = candidates.groupBy("pivot").agg(
            _block_count(F.sum(_document_load())).alias("blocks")
        )
        large_groups = store(large_groups.filter(F.col("blocks") > 1))
        edges = _confirm(
            _plan_initial_comparisons(candidates, large_groups), sets, rule, store
        )
        components = connected_components(edges.union(exact_edges))
        if not large_groups.isEmpty():
            large_group_docs = join_materialized_lookup(
                candidates, large_groups[["pivot"]], ["pivot"], "semi"
            )
            comparisons = _plan_remaining_comparisons(
                _prune_unmatchable_members(large_group_docs, sets, rule, store),
                components,
                store,
            )
            edges = _confirm(comparisons, sets, rule, store)
            components = connected_components(edges.union(components))
        return stage(sketches.select("doc_id", "n_shingles")), components


def _build_candidate_groups(
    sketches: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to canonical documents, and those documents' pivots."""
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    key_cols = ["doc_id", "set_hash"]
    exact_matches = _assign_pivots(valid_sketches.select(key_cols), "set_hash", store)
    exact_duplicates = store(exact_matches.filter(F.col("doc_id") != F.col("pivot")))
    canonical_docs = join_materialized_lookup(
        valid_sketches, exact_duplicates.select(key_cols), key_cols, "anti"
    )
    banded = canonical_docs.select(
        "doc_id", "n_shingles", F.explode("bands").alias("band")
    )
    candidates = store(_assign_pivots(banded, "band", store).drop("band").distinct())
    return exact_duplicates.select("doc_id", "pivot"), candidates


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    n_bands = required_band_count(rule.threshold, rule.miss_chance)
    multipliers = permutation_multipliers(n_bands * BAND_PERMUTATIONS, rule.seed)

    def sketch_batch(rows: pa.RecordBatch) -> list:
        sets = _texts_to_shingle_sets(rows["text"], rule.shingle_words)
        keys = band_keys(
            np.stack([compute_signature(shingles, multipliers) for shingles in sets])
        )
        return [
            rows["doc_id"],
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            pa.ListArray.from_arrays(np.arange(len(sets) + 1) * n_bands, keys),
        ]

    schema = "doc_id long, n_shingles long, set_hash binary, bands array<long>"
    return map_text_batches(texts, sketch_batch, schema)


def _build_shingle_sets(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def shingle_batch(rows: pa.RecordBatch) -> list:
        sets = _texts_to_shingle_sets(rows["text"], rule.shingle_words)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        return [
            rows["doc_id"],
            pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
        ]

    sets = map_text_batches(texts, shingle_batch, "doc_id long, shingles array<long>")
    return sets.filter(F.size("shingles") > 0)


def _texts_to_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, offsets = shingle_hashes(texts, shingle_words)
    return [
        sorted_unique(hashes[start:end]) for start, end in pairwise(offsets.tolist())
    ]


def _assign_pivots(rows: DataFrame, key: str, store: Materializer) -> DataFrame:
    """Keep rows whose key is shared by multiple ids, adding the key's smallest id as `pivot`."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    shared_keys = groups.filter(F.col("last") > F.col("pivot")).drop("last")
    return join_materialized_lookup(rows, store(shared_keys), [key])


def _document_load() -> Column:
    return F.col("n_shingles") + _DOCUMENT_OVERHEAD


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_LOAD)


def _dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), blocks)


def _plan_initial_comparisons(
    candidates: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Assign each candidate to one block of its group, and replicate the pivot to every block."""
    with_counts = join_materialized_lookup(
        candidates, large_groups, ["pivot"], "left"
    ).fillna({"blocks": 1})
    pivot_blocks = F.when(
        F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), with_counts.blocks - 1)
    )
    assignments = with_counts.withColumn(
        "block", F.explode(pivot_blocks.otherwise(F.array(_dealt("blocks"))))
    )
    return assignments.select("doc_id", F.xxhash64("pivot", "block").alias("meeting"))


def _prune_unmatchable_members(
    candidates: DataFrame, sets: DataFrame, rule: SimilarityRule, store: Materializer
) -> DataFrame:
    """Drop candidates with too many unshared shingles to reach the similarity threshold."""
    candidate_sets = join_materialized_lookup(
        sets, store(candidates.select("doc_id").distinct()), ["doc_id"], "semi"
    )
    exploded = candidate_sets.withColumns(
        {"size": F.size("shingles"), "shingle": F.explode("shingles")}
    )
    doc_frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        doc_frequencies.filter(F.col("holders") == 1).groupBy("doc_id", "size").count()
    )
    threshold = _threshold_fraction(rule)
    n_shared = F.col("size") - F.col("count")
    size = F.col("size").cast("long")
    unmatchable = unshared_counts.filter(
        n_shared * threshold.denominator < size * threshold.numerator
    )
    unmatchable = store(unmatchable.select("doc_id", size.alias("n_shingles")))
    return join_materialized_lookup(
        candidates, unmatchable, unmatchable.columns, "anti"
    )


def _plan_remaining_comparisons(
    candidates: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Pair each block outside a group's largest component with every block in that group."""
    labelled = join_materialized_lookup(candidates, components, ["doc_id"], "left")
    labelled = store(
        labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    component_loads = labelled.groupBy("pivot", "component_id").agg(
        F.sum(_document_load()).alias("load")
    )
    block_counts = component_loads.groupBy("pivot").agg(
        F.max_by("component_id", F.struct("load", "component_id")).alias("core"),
        _block_count(F.sum("load") - F.max("load")).alias("outer"),
        _block_count(F.max("load")).alias("inner"),
    )
    rows = join_materialized_lookup(
        labelled, store(block_counts.filter(F.col("outer") > 0)), ["pivot"]
    )
    in_largest = F.col("component_id") == F.col("core")
    n_outer_blocks = F.col("outer")
    block_id = F.when(in_largest, n_outer_blocks + _dealt("inner")).otherwise(
        _dealt("outer")
    )
    n_comparisons = F.when(in_largest, n_outer_blocks).otherwise(
        n_outer_blocks + F.col("inner")
    )
    rows = rows.withColumns(
        {"block": block_id, "other": F.explode(F.sequence(F.lit(0), n_comparisons - 1))}
    )
    comparison_id = F.xxhash64(
        "pivot", F.least("block", "other"), F.greatest("block", "other")
    )
    return rows.select("doc_id", comparison_id.alias("meeting"))


def _confirm(
    meetings: DataFrame, sets: DataFrame, rule: SimilarityRule, store: Materializer
) -> DataFrame:
    """Verify each comparison group (`meeting`) by exact Jaccard and return its spanning forest."""
    threshold = _threshold_fraction(rule)

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        shingles = group["shingles"].combine_chunks()
        roots = _find_local_components(
            shingles.flatten(), shingles.value_lengths().to_numpy(), threshold
        )
        ids = group["doc_id"].to_numpy()
        is_non_root = ids != ids[roots]
        return pa.table({"doc_id": ids[is_non_root], "root": ids[roots][is_non_root]})

    comparisons_by_doc = store(
        meetings.groupBy("doc_id").agg(F.collect_set("meeting").alias("meetings"))
    )
    candidate_sets = join_materialized_lookup(sets, comparisons_by_doc, ["doc_id"])
    candidate_sets = candidate_sets.select(
        F.explode("meetings").alias("meeting"), "doc_id", "shingles"
    )
    return candidate_sets.groupBy("meeting").applyInArrow(
        build_spanning_forest, "doc_id long, root long"
    )


def _find_local_components(
    shingles: pa.Array, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the smallest index in each set's component, stopping early once no merges remain."""
    encoded = shingles.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    offsets = lengths_to_offsets(sizes)
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    roots = np.arange(len(sizes))
    for i in range(len(sizes) - 1):
        remaining_roots = roots[i + 1 :]
        next_offset = offsets[i + 1]
        if (remaining_roots == roots[i]).all():
            break
        current_codes = codes[offsets[i] : next_offset]
        in_current_set[current_codes] = True
        intersection = np.add.reduceat(
            in_current_set[codes[next_offset:]],
            offsets[i + 1 : -1] - next_offset,
            dtype=int,
        )
        in_current_set[current_codes] = False
        union = sizes[i + 1 :] - intersection + sizes[i]
        matched_roots = remaining_roots[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if len(matched_roots):
            matched_roots = np.append(matched_roots, roots[i])
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots


def _threshold_fraction(rule: SimilarityRule) -> Fraction:
    """Return the threshold as an integer ratio, so that pairs exactly at the threshold match."""
    return Fraction(rule.threshold).limit_denominator(10_000)
