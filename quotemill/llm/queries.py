"""Jobs that run the operators on the tables in a data directory, using production parameters.

Jobs that train a model hold out one fold of the documents and flag it as ``held_out`` for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.catalog import index_by_name
from quotemill.llm.decontamination import find_contamination
from quotemill.llm.documents import BENCHMARK, DOCUMENTS, LABELS, PAGES, in_fold
from quotemill.llm.html_extraction import extract_main_text
from quotemill.llm.jaccard_join import near_duplicate_groups
from quotemill.llm.language_id import LanguageProfiles
from quotemill.llm.language_model import LanguageModel
from quotemill.llm.line_dedup import deduplicate_lines
from quotemill.llm.mixing import MixConfig, mix_sources
from quotemill.llm.quality_ranking import rank_quality
from quotemill.llm.quality_rules import assess_quality
from quotemill.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel

CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1

# Upsample curated sources (up to two epochs) relative to the web crawl, and upweight lower-resource languages.
MIX_CONFIG = MixConfig(
    sources_by_domain={
        "books": ["src1", "src2", "src3", "src4"],
        "news": ["src5", "src6", "src7", "src8"],
        "encyclopedia": ["src9", "src10"],
    },
    domain_weights={"web": 45, "books": 25, "news": 15, "encyclopedia": 15},
    language_weights={"en": 3, "de": 1, "es": 1, "fr": 1},
    max_epochs=2,
)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(DOCUMENTS.read(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(CLASSIFIER_FOLD)
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses a 0.5 threshold; ``flagged`` uses a per-language one."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(CLASSIFIER_FOLD)
    scores = ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic")
    ).score(docs)
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the documents for the training mixture, with their epoch and order."""
    return mix_sources(DOCUMENTS.read(spark, data_dir), MIX_CONFIG).drop(
        "text", "n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by pairwise ranking, scaled so that the decision threshold is 0.3."""
    scores = rank_quality(
        DOCUMENTS.read(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
        pass_score=0.3,
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        in_fold(CLASSIFIER_FOLD).alias("held_out"),
        "score",
        predicted,
        "strength",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(PAGES.read(spark, data_dir))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 over 4-word shingles."""
    return near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), width=4, threshold=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    predictions = assess_quality(DOCUMENTS.read(spark, data_dir))
    return predictions.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, including a digest of the matched item ids."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram baseline and the hidden Markov model."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    model = LanguageModel.fit(docs.filter(~held_out))
    count_columns = [
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.value.total).cast("long").alias("train_tokens"),
    ]
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "perplexity"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return (
        LABELS.read(spark, data_dir)
        .filter(~in_fold(CLASSIFIER_FOLD))
        .select("doc_id", F.col(label_column).alias("label"))
    )


JOBS = index_by_name(
    page_texts,
    language_id,
    quality_verdicts,
    quality_scores,
    toxicity_scores,
    likelihood_scores,
    fuzzy_line_dedup,
    jaccard_groups,
    benchmark_overlap,
    source_mixture,
)
