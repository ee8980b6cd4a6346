"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet, so
losing an executor only recomputes the current stage. All stages but the last preserve the input
columns regardless of their names, and empty input yields empty output. Each stage first releases
the memory held by earlier stages, so that memory usage does not accumulate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.documents import read_documents
from payscope.llm.language import LanguageModel, filter_identified_documents
from payscope.llm.mixing import mix_sources
from payscope.llm.near_dedup import drop_near_duplicates
from payscope.llm.queries import MIX_CONFIG, packing_layout
from payscope.llm.substring_dedup import drop_repeated_passages
from payscope.runtime import shrink_heaps, stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Null texts and texts without letters are dropped. Rows with a null `lang` are still classified.
    """
    shrink_heaps(spark)
    return filter_identified_documents(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one lowest-id row per cluster.

    Texts without words and rows without an id are not clustered and pass through unchanged.
    """
    shrink_heaps(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document containing them.

    Documents left empty are dropped. Null and short texts are unchanged, and `n_chars` is
    recomputed.
    """
    shrink_heaps(spark)
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words.

    A document sampled twice appears as two identical rows.
    """
    shrink_heaps(spark)
    return mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Null text counts as empty."""
    shrink_heaps(spark)
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
