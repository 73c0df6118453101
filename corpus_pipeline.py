"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gridomen.llm import bpe, packing, quality
from gridomen.llm.exact import drop_exact_duplicates
from gridomen.llm.jaccard import drop_near_duplicates
from gridomen.llm.passages import deduplicate_passages
from gridomen.llm.queries import END_OF_DOCUMENT, read_labels
from gridomen.llm.runtime import scratch_space, stored
from gridomen.sources.tables import read_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those with high perplexity under a model trained on trusted documents."""
    return quality.filter_by_perplexity(
        docs, quality.filter_trusted_documents(docs, read_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document containing them."""
    return deduplicate_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return each chunk with its token ids and position in a 4096-token sequence."""
    chunks = packing.chunk_documents(
        docs, bpe.Vocabulary(bpe.vocabulary_path()), END_OF_DOCUMENT
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages.

    Each intermediate output is released once the next stage has written its own.
    """
    docs = read_input(
        spark,
        f"{sf_dir}/documents.parquet",
        ["doc_id", "text", "lang"],
        "the documents",
    )
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as scratch_stack:
        for _, stage in cleaning_stages:
            with scratch_stack.pop_all():
                store = scratch_stack.enter_context(scratch_space(spark))
                docs = store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
