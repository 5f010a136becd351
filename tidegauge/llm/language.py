"""Two-stage language identification: predict the family, then the language within it.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) over hashed character n-grams. A classifier
trained on just two closely related languages learns the features that distinguish them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, map_from_arrays, row_number, when, xxhash64

from tidegauge.llm.batches import casefold_code_points, hash_ngrams, count_values
from tidegauge.llm.columns import arrow_batch_udf, sanitize_text, with_struct_fields
from tidegauge.llm.runtime import prepare_workers, checkpoint_and_release_shuffles
from tidegauge.operators.joins import broadcast_if_small

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted languages are grouped into the "other" family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
        "yi",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}
# Each classifier has 64 KB of weights, so this keeps the broadcast model under 128 MB.
MAX_CLASSIFIERS = 2000
_FEATURE_BITS = 14
_NGRAM_LENGTHS = (1, 2, 3)
# Scale for converting a margin to a confidence: 0 maps to 0, and the training target of 1 maps to 0.9999.
_STEEPNESS = 5.0
_PENALTY, _MAX_EPOCHS, _TOLERANCE = 10.0, 30, 0.02
_FEATURE_VECTOR_TYPE = pa.struct({"features": pa.binary(), "values": pa.binary()})
_PREDICTION_TYPE = pa.struct(
    {"family_pred": pa.string(), "lang_pred": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one linear SVMs. Column ``i`` of ``weights`` scores class pair ``i``, with its first class as positive."""

    contestants: tuple[str, ...]
    weights: np.ndarray

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(len(self.contestants), 1)

    def decide(self, features: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the largest minimum margin (the winner of all its pairs, if any) and its confidence."""
        margins = np.full((len(self.contestants),) * 2, np.inf)
        margins[self._pairs] = values @ self.weights.take(features, axis=0)
        margins[self._pairs[::-1]] = -margins[self._pairs]
        min_margins = margins.min(axis=1)
        return self.contestants[min_margins.argmax()], math.tanh(
            _STEEPNESS * max(min_margins.max(), 0)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str | None, str, float]:
        """Return the predicted family, the predicted language and the product of their confidences."""
        if text is None or not self.languages:
            return None, UNDETERMINED, 0.0
        feature_vector = _extract_ngram_features(text)
        family, family_confidence = self.families.decide(*feature_vector)
        language, confidence = self.languages[family].decide(*feature_vector)
        return family, language, family_confidence * confidence


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of the square roots of the relative frequencies of hashed letter n-grams."""
    letters = casefold_code_points(text, "LM").astype(np.uint64)
    grams = np.concatenate([hash_ngrams(letters, length) for length in _NGRAM_LENGTHS])
    features, counts = count_values((grams >> (64 - _FEATURE_BITS)).astype(np.int32))
    return features, np.sqrt(counts / len(grams), dtype=np.float32)


def _null_if_no_letters(text: Column) -> Column:
    return when(text.rlike(r"\p{L}"), text)


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``. The pairwise classifiers are trained in parallel.

    Rows with no label or no letters are dropped, and texts are deduplicated per language. If no rows remain, the model
    has no languages. Raises ``ValueError`` if more than ``MAX_CLASSIFIERS`` classifiers would be needed.

    Args:
        texts_per_language: Maximum sample size per language. The texts with the smallest hashes are used, untruncated.
    """
    prepare_workers(labelled.sparkSession)
    texts = labelled.select(
        "lang",
        _null_if_no_letters(sanitize_text()).alias("text"),
        xxhash64("text").alias("draw"),
    ).dropna()
    hashes = checkpoint_and_release_shuffles(texts.select("lang", "draw").distinct())
    text_counts = dict(hashes.groupBy("lang").count().take(MAX_CLASSIFIERS + 2))

    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(text_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, "other"), []
        ).append(language)
    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in family}
            for family in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_maps for pair in combinations(classes.values(), 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"the languages need more than {MAX_CLASSIFIERS} machines; group them into more even families"
        )

    sampled_hashes = checkpoint_and_release_shuffles(
        _select_smallest_hashes(hashes, text_counts, texts_per_language)
    )
    sample = texts.join(
        broadcast_if_small(sampled_hashes, len(text_counts) * texts_per_language),
        ["lang", "draw"],
    )
    weights = _train_pairwise_classifiers(
        sample.dropDuplicates(["lang", "draw"]), class_pairs, texts_per_language
    )
    weight_blocks = np.split(
        weights, np.cumsum([math.comb(len(classes), 2) for classes in class_maps])
    )
    family_model, *language_models = (
        OneVsOneClassifier(tuple(classes), block.T.copy())
        for classes, block in zip(class_maps, weight_blocks)
    )
    return LanguageModel(family_model, dict(zip(languages_by_family, language_models)))


def _select_smallest_hashes(
    hashes: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` smallest hashes per language, with their rank in ``place``.

    Hashes are uniform, so a language's text count gives a cutoff for prefiltering. Only a few extra rows are ranked.
    """
    oversample_size = sample_size + 8 * math.sqrt(sample_size) + 30
    count_map = map_from_arrays(
        lit([*text_counts]).cast("array<string>"),
        lit([*text_counts.values()]).cast("array<long>"),
    )
    candidates = hashes.where(
        (col("draw") / 2.0**64 + 0.5) * count_map[col("lang")] <= oversample_size
    )
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked.where(col("place") <= sample_size)


def _train_pairwise_classifiers(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    texts_per_class: int,
) -> np.ndarray:
    """Train one row of weights per class pair. Each class's sample quota is split evenly across its languages."""
    weights = np.zeros((len(class_pairs), 1 << _FEATURE_BITS), np.float32)
    if not class_pairs:
        return weights

    @arrow_batch_udf(_FEATURE_VECTOR_TYPE)
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                tuple(part.tobytes() for part in _extract_ngram_features(text))
                for text in texts.to_pylist()
            ],
            _FEATURE_VECTOR_TYPE,
        )

    assignments = [
        {
            "duel": np.int32(pair_id),
            "lang": language,
            "side": label,
            "quota": math.ceil(texts_per_class / len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for language in languages
    ]
    assignments_df = broadcast_if_small(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments)),
        len(assignments),
    )
    examples = (
        with_struct_fields(sample, featurize("text"))
        .drop("text")
        .join(assignments_df, "lang")
        .where("place <= quota")
    )
    by_pair = examples.repartitionById(len(class_pairs), "duel").groupBy("duel")
    for row in by_pair.applyInArrow(
        _train_linear_svm, "duel int, weights binary"
    ).collect():
        weights[row.duel] = np.frombuffer(row.weights, np.float32)
    return weights


def _train_linear_svm(examples: pa.Table) -> pa.Table:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rows = [
        (
            np.frombuffer(row["features"], np.int32),
            row["side"] * np.frombuffer(row["values"], np.float32),
        )
        for row in examples.sort_by(
            [("draw", "ascending"), ("lang", "ascending")]
        ).to_pylist()
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(rows)
    ridge = 0.5 / _PENALTY
    rng = np.random.RandomState(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = float(values @ weights.take(features)) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[features] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family_pred``, ``lang_pred`` and a ``score`` in [0, 1], using only the full ``text``. Does not shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    go to the language whose code sorts first. Texts may have any length. All rows are preserved, including duplicates,
    and existing columns with the output names are overwritten. Empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_batch_udf(_PREDICTION_TYPE)
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(broadcast_model.value.predict, texts.to_pylist())),
            _PREDICTION_TYPE,
        )

    return with_struct_fields(docs, identify(_null_if_no_letters(sanitize_text())))
