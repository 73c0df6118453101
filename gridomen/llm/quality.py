"""Document quality filtering by perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    expr,
    lit,
    ln,
    percentile,
    struct,
)

from gridomen.errors import SettingsError
from gridomen.execution import hint_join_by_size
from gridomen.llm.kneser_ney import NgramModel, text_key
from gridomen.llm.runtime import doc_id, stored

BINS_PER_NAT = 256


@dataclass(frozen=True)
class QualityRule:
    """Perplexity threshold settings: ``tolerance`` times a ``quantile`` of each language's perplexities.

    A high quantile alone (a tolerance of 1) would reject a fixed fraction of even a clean corpus, and
    would let low-quality text inflate the threshold. Languages with fewer than ``min_texts`` texts
    fall back to the corpus-wide quantile. Perplexity is noisy for short texts, so the threshold for
    a text of n tokens is multiplied by exp(``benefit_of_doubt`` / n).
    """

    quantile: float = 0.6
    tolerance: float = 3.0
    min_texts: int = 10
    benefit_of_doubt: float = 8.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.quantile <= 1
            or self.tolerance <= 0
            or self.benefit_of_doubt < 0
        ):
            raise SettingsError(
                "the quantile must be in (0, 1], and the allowances positive"
            )


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one high-quality, non-toxic label. A null ``toxic`` counts as non-toxic."""
    trusted_ids = labels.filter("quality = 1 AND NOT toxic <=> 1").select(doc_id())
    return documents.join(hint_join_by_size(trusted_ids), "doc_id", "semi")


def score_quality(
    documents: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return doc_id, lang, text_key, n_tokens, perplexity, max_perplexity and a ``keep`` flag for each row.

    The model is trained on all of ``trusted``. Quantiles are computed per language over distinct texts
    outside the training set, because training texts have artificially low perplexity and duplicates
    must not shift the threshold. Quantiles are exact up to a bin width of 0.4%. If every text is in
    the training set, all are kept.

    A null language forms its own group. Texts that are null or have no words are rejected, and the
    threshold is inclusive. Identical texts in one language, including duplicate rows, get identical results.
    """
    document_keys = stored(documents.select(doc_id(), *_score_join_keys()))
    return _with_quality_scores(document_keys, documents, trusted, rule)


def filter_by_perplexity(
    documents: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``keep``, with all their columns.

    Texts are deduplicated before scoring, so a frequent text cannot skew a single task.
    """
    distinct_keys = stored(documents.select(*_score_join_keys()).distinct())
    rejected = stored(
        _with_quality_scores(distinct_keys, documents, trusted, rule)
        .filter("NOT keep")
        .select(*distinct_keys.columns)
    )
    keyed_documents = documents.select(
        struct("*").alias("document"), text_key().alias("key")
    )
    join_condition = expr("key = text_key AND string(document.lang) <=> lang")
    return keyed_documents.join(
        hint_join_by_size(rejected), join_condition, "anti"
    ).select("document.*")


def _score_join_keys() -> list[Column]:
    return [col("lang").cast("string"), text_key().alias("text_key")]


def _with_quality_scores(
    keys_df: DataFrame, documents: DataFrame, trusted: DataFrame, rule: QualityRule
) -> DataFrame:
    """Add quality scores to ``keys_df``, a materialised table of each document's lang and text_key."""
    scores = NgramModel.train(trusted).score(documents)
    held_out_scores = (
        keys_df.select("lang", "text_key")
        .distinct()
        .join(
            trusted.select(text_key().alias("text_key")).distinct(), "text_key", "anti"
        )
        .join(scores.filter("n_tokens > 1"), "text_key")
    )
    histogram = stored(
        held_out_scores.groupBy(
            "lang", ceil(ln("perplexity") * BINS_PER_NAT).alias("bin")
        ).count()
    )
    global_quantiles = _perplexity_quantiles(
        histogram.withColumn("lang", lit("")), rule.quantile
    ).collect()
    lang_quantiles = _perplexity_quantiles(histogram, rule.quantile).filter(
        col("texts") >= rule.min_texts
    )
    log_quantile = coalesce(
        "level", lit(global_quantiles[0].level if global_quantiles else float("inf"))
    )
    threshold = rule.tolerance * exp(
        log_quantile + rule.benefit_of_doubt / col("n_tokens")
    )
    return (
        keys_df.join(scores, "text_key")
        .join(
            hint_join_by_size(lang_quantiles.withColumnRenamed("lang", "of")),
            expr("lang <=> of"),
            "left",
        )
        .select(
            *keys_df.columns,
            "n_tokens",
            "perplexity",
            threshold.alias("max_perplexity")
        )
        .withColumn("keep", expr("n_tokens > 1 AND perplexity <= max_perplexity"))
    )


def _perplexity_quantiles(histogram: DataFrame, quantile: float) -> DataFrame:
    """Return the text count (``texts``) and log-perplexity quantile (``level``) for each language."""
    log_quantile = percentile("bin", quantile, col("count")) / BINS_PER_NAT
    return histogram.groupBy("lang").agg(
        F.sum("count").alias("texts"), log_quantile.alias("level")
    )
