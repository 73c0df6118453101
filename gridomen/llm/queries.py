"""Report queries that each run one operator, with fixed settings, over the full tables in a directory.

Long texts and arrays are returned as digests so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from gridomen.llm import bpe, packing, quality
from gridomen.llm.exact import ExactDedupStream
from gridomen.llm.jaccard import jaccard_components
from gridomen.llm.language import LanguageModel
from gridomen.llm.passages import remove_repeated_passages
from gridomen.llm.repeats import remove_repeated_bytes
from gridomen.sources.tables import read_input

END_OF_DOCUMENT = 1


def read_table(
    spark: SparkSession, sf_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns from a Parquet table in ``sf_dir``."""
    return read_input(
        spark, f"{sf_dir}/{table_name}.parquet", columns, f"the table {table_name}"
    ).select(*columns)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have Jaccard similarity >= 0.85."""
    return jaccard_components(_read_texts(spark, sf_dir), words=4, threshold=0.85)


def texts_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, sf_dir))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    documents = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = LanguageModel.train(documents.filter(~is_held_out))
    return model.identify(documents.drop("lang")).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    vocabulary = bpe.Vocabulary(tokenizer or bpe.vocabulary_path())
    return bpe.round_trip(_read_texts(spark, sf_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run streaming exact deduplication and report the retained copy for each document."""
    stream = ExactDedupStream(spark, f"{sf_dir}/documents.parquet").catch_up()
    return stream.decisions().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a language model trained on those labelled as high quality."""
    documents = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    trusted = quality.filter_trusted_documents(documents, read_labels(spark, sf_dir))
    return quality.score_quality(documents, trusted).drop("text_key")


def packed_chunks(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each chunk."""
    vocabulary = bpe.Vocabulary(tokenizer or bpe.vocabulary_path())
    chunks = packing.chunk_documents(
        _read_texts(spark, sf_dir), vocabulary, END_OF_DOCUMENT
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_byte_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and return per-document removal statistics."""
    return remove_repeated_bytes(_read_texts(spark, sf_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return read_table(spark, sf_dir, "labels", "doc_id", "quality", "toxic")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", "doc_id", "text")
