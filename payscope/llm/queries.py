"""Report queries that run each operator over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import (
    mixing,
    near_dedup,
    packing,
    search,
    substring_dedup,
    token_counts,
)
from payscope.llm.documents import read_documents
from payscope.llm.language import LanguageModel
from payscope.llm.quality import QualityModel
from payscope.llm.token_files import read_token_files, write_token_files
from payscope.llm.tokenizing import resolve_tokenizer_path
from payscope.operators.joins import join_materialized_lookup
from payscope.runtime import new_scratch_path, stage
from payscope.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)

TOXIC, POOR, CLEAN = range(3)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not `held_out`."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_documents(spark, data_dir)
    model = LanguageModel.fit(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% five-word shingle similarity."""
    rule = near_dedup.SimilarityRule(threshold=0.85)
    return near_dedup.find_duplicate_groups(read_documents(spark, data_dir), rule)


def trimmed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return substring_dedup.trim_passages(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `taken` from each document when mixing sources with `MIX_CONFIG`."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), MIX_CONFIG)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of up to 2,048 tokens."""
    return packing_layout(read_documents(spark, data_dir))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        documents, resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by integer inner product for every fiftieth embedding."""
    vectors = search.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 256
    )
    matches = search.find_top_k_matches(
        vectors.filter(F.col("id") % 50 == 0), vectors, k=5
    )
    return matches.withColumnRenamed("id", "vec_id")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `labels` and return each document's expected grade (0 toxic, 1 poor, 2 clean),
    its probability of being clean, and whether that probability is at least 0.5."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    grades = stage(label_grades(read_table(spark, data_dir, "labels")))
    model = QualityModel.fit(join_materialized_lookup(texts, grades, ["doc_id"]))
    scored = texts.select("doc_id", model.rate(CLEAN).alias("rating")).select(
        "doc_id", "rating.*"
    )
    return scored.withColumn(
        "kept", F.coalesce(F.col("tail_chance") >= 0.5, F.lit(True))
    )


def label_grades(labels: DataFrame) -> DataFrame:
    """Return the lowest `grade` per labelled document. Clean requires both labels to agree, and
    documents that are not labelled clean, poor or toxic are dropped."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(toxic == 1, TOXIC).when(quality == 0, POOR)
    grade = grade.when((toxic == 0) & (quality == 1), CLEAN)
    return labels.groupBy("doc_id").agg(F.min(grade).alias("grade")).dropna()


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all texts as token shards, then read back each document's location and checksum."""
    shard_dir = out_dir or new_scratch_path(spark, "tokens")
    documents = read_documents(spark, data_dir)
    write_token_files(
        documents, shard_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    return (
        read_token_files(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's opening sentence and in each subsequent paragraph."""
    documents = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return token_counts.count_section_tokens(
        documents, token_counts.split_sections(), tokenizer_path
    )
