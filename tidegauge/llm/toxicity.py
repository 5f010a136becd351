"""Toxicity scoring with gradient-boosted trees on dense features, calibrated by isotonic regression.

Lexicons are learned from the labels, so they adapt to the languages in the corpus. To prevent target leakage, the
features of each training text use an out-of-fold lexicon, and the calibration is fitted on folds held out from tree
training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from tidegauge.llm.batches import as_lists
from tidegauge.llm.columns import arrow_batch_udf, sanitize_text, temp_column_name
from tidegauge.llm.runtime import prepare_workers, checkpoint_and_release_shuffles
from tidegauge.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    distinct_terms,
)
from tidegauge.operators.joins import broadcast_if_small

FOLDS = 8
_CALIBRATION_FOLDS = 2
# Caps the model size: only the highest-weighted terms across all lexicons are kept.
MAX_TERMS = 50_000
# A term is kept if the lower confidence bound of its toxic rate reaches _MIN_WEIGHT (0 = base rate, 1 = always toxic).
_MIN_WEIGHT, _CONFIDENCE_Z = 0.3, 2.0
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by ``fit_toxicity_model``. If ``trees`` is None, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 20,
    known_words: Sequence[str] = (),
) -> ToxicityModel:
    """Fit a model on the ``text`` of the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are dropped. Texts are deduplicated, and a text is toxic if any of its labels is. If several
    texts share an id, the last in sort order is used. With a single class or no examples, the model predicts a
    constant: the share of toxic examples, or 0.

    Args:
        max_examples: Maximum training sample size. The labelled documents with the smallest id hashes are sampled.
        trees: Number of boosting iterations.
        known_words: At most ``MAX_TERMS`` single words known to be offensive that the labels may not cover, such as
            those of a language with few examples. They and their stems are added to the lexicons with maximum weight.
    """
    if len(known_words) > MAX_TERMS or any(
        len(word.split()) != 1 for word in known_words
    ):
        raise ValueError(f"known_words must be at most {MAX_TERMS} single words")
    prepare_workers(docs.sparkSession)
    examples = checkpoint_and_release_shuffles(
        _sample_examples(docs, labels, max_examples)
    )
    counts = np.zeros((FOLDS, 2))
    for fold, toxic, count in examples.groupBy("fold", "toxic").count().collect():
        counts[fold, toxic] = count
    base_rate = float(counts[:, 1].sum() / max(counts.sum(), 1))
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    lexicon = _learn_lexicon(examples, base_rate).with_words(known_words)
    features_df = examples.withColumn(
        "features", _build_feature_vector(col("text"), col("fold"), lexicon)
    ).drop("text")
    # Fixed partitioning and row order make training reproducible on any cluster.
    partition_id = pmod(shiftright("draw", 32), _TRAINING_TASKS).cast("int")
    features_df = checkpoint_and_release_shuffles(
        features_df.repartitionById(_TRAINING_TASKS, partition_id).sortWithinPartitions(
            "draw"
        )
    )
    train_df = calibration_df = features_df
    if (
        counts[:_CALIBRATION_FOLDS].sum(axis=0).all()
        and counts[_CALIBRATION_FOLDS:].sum(axis=0).all()
    ):
        is_holdout = col("fold") < _CALIBRATION_FOLDS
        train_df = features_df.where(~is_holdout)
        calibration_df = features_df.where(is_holdout)
    classifier = GBTClassifier(
        labelCol="toxic", maxIter=trees, maxDepth=3, maxBins=128, stepSize=0.2, seed=0
    )
    gbt_model = classifier.fit(train_df)
    margins = _with_margin(calibration_df, gbt_model, "features", "margin")
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin").fit(
        margins
    )
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the whole ``text`` is toxic.

    Each text is scored independently, without a shuffle, and may have any length. A null text is treated as empty and
    scores the same as a text with no toxicity signals. All rows are preserved, including duplicates, and an existing
    ``score`` column is replaced. Empty input gives empty output.
    """
    if model.trees is None:
        return docs.withColumn("score", lit(model.base_rate))
    prepare_workers(docs.sparkSession)
    features_col = temp_column_name()
    margin_col = temp_column_name()
    score_col = temp_column_name()
    features_df = docs.withColumn(
        features_col, _build_feature_vector(sanitize_text(), lit(FOLDS), model.lexicon)
    )
    calibration = (
        model.calibration.copy().setFeaturesCol(margin_col).setPredictionCol(score_col)
    )
    scored_df = calibration.transform(
        _with_margin(features_df, model.trees, features_col, margin_col)
    )
    return scored_df.withColumn("score", col(score_col)).drop(
        features_col, margin_col, score_col
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` distinct texts, each with its label, hash and fold."""
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = (
        doc_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "semi")
    )
    sampled_labels = checkpoint_and_release_shuffles(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = texts.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    return examples.withColumn("draw", xxhash64("text")).withColumn(
        "fold", pmod("draw", FOLDS)
    )


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Weight each term by the Wilson lower bound of its toxic rate: once per excluded fold, then on all folds."""
    terms = arrow_batch_udf(pa.list_(pa.string()))(distinct_terms)("text")
    exploded_terms = examples.withColumn("terms", terms).select(
        "fold", "toxic", explode("terms").alias("term")
    )
    term_counts = exploded_terms.groupBy("term", "fold").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )

    def compute_weight(excluded_fold: int) -> Column:
        n_toxic, n_texts = (
            F.sum(when(col("fold") != excluded_fold, col(name)))
            for name in ("toxic", "texts")
        )
        spread = _CONFIDENCE_Z * sqrt(
            n_toxic * (n_texts - n_toxic) / n_texts + _CONFIDENCE_Z**2 / 4
        )
        lift = (
            (n_toxic + _CONFIDENCE_Z**2 / 2 - spread) / (n_texts + _CONFIDENCE_Z**2)
            - base_rate
        ) / (1 - base_rate)
        return when(lift >= _MIN_WEIGHT, lift).otherwise(0.0)

    term_weights = term_counts.groupBy("term").agg(
        array(*map(compute_weight, range(FOLDS + 1))).alias("weights")
    )
    top_terms = (
        term_weights.where(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .take(MAX_TERMS)
    )
    return Lexicon(
        [row.term for row in top_terms],
        np.array([row.weights for row in top_terms]).reshape(-1, FOLDS + 1).T,
    )


def _build_feature_vector(text: Column, fold: Column, lexicon: Lexicon) -> Column:
    @arrow_batch_udf(pa.list_(pa.float64()))
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = extract_dense_features(texts, folds.to_numpy(), lexicon)
        return as_lists(features.ravel(), np.arange(len(texts) + 1) * len(FEATURES))

    return array_to_vector(extract_features(text, fold))


def _with_margin(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, margin_col: str
) -> DataFrame:
    trees = (
        trees.copy()
        .setFeaturesCol(features_col)
        .setRawPredictionCol(margin_col)
        .setProbabilityCol("")
        .setPredictionCol("")
    )
    return trees.transform(df).withColumn(
        margin_col, vector_to_array(col(margin_col))[1]
    )
