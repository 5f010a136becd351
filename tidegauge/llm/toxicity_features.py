"""Batch extraction of the dense features used for toxicity scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegauge.llm.batches import (
    as_lists,
    lengths_to_offsets,
    split_words,
    count_values,
)

# Stem length per lexicon, or None for whole words. Stems also match word forms not seen in training.
LEXICONS = {"word": None, "short_stem": 5, "long_stem": 7}
FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in LEXICONS
        for measure in ("density", "total", "peak")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "yourselves", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch", "euer"),
    *("tu", "toi", "ton", "tes", "vous", "votre", "vos"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)
PROXIMITY_WINDOW_WORDS = 5
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^[013457@$]\pL\pL|^(\pL[.\-_*]){3}"
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"


@dataclass(frozen=True)
class Lexicon:
    """Terms associated with toxic texts, weighted from 0 to 1. Stems end in ``*``.

    Row ``i`` of ``weights`` is learned with training fold ``i`` excluded; the last row is learned from all folds.
    """

    terms: list[str]
    weights: np.ndarray

    def with_words(self, words: Sequence[str]) -> Lexicon:
        """Return a copy in which ``words`` and their stems have weight 1 in every fold."""
        (new_terms,) = distinct_terms(pa.array([" ".join(words)])).to_pylist()
        weights = dict(zip(self.terms, self.weights.T)) | dict.fromkeys(
            new_terms, np.ones(len(self.weights))
        )
        return Lexicon(
            list(weights),
            np.array(list(weights.values())).reshape(-1, len(self.weights)).T,
        )


class _WordBatch:
    """A tokenized batch of texts, dictionary-encoded so that word properties are computed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.bounds = split_words(texts)
        self.spellings = words.dictionary.cast(pa.string())
        self.spelling = words.indices.to_numpy()
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        normalized = pc.utf8_rtrim(
            pc.utf8_ltrim(pc.utf8_lower(self.spellings), _PUNCTUATION),
            _PUNCTUATION + "$@",
        )
        self.obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        translation_table = str.maketrans({**_LEETSPEAK_MAP, **dict.fromkeys(".-_*")})
        deobfuscated = [
            word.translate(translation_table)
            for word in normalized.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            normalized, self.obfuscated, pa.array(deobfuscated, pa.string())
        )

    def terms(self, stem_length: int | None) -> pa.Array:
        """Return the lexicon term for each distinct word, or null if the word is too short."""
        terms = (
            pc.utf8_replace_slice(self.plain, stem_length, 1 << 30, "*")
            if stem_length
            else self.plain
        )
        return pc.if_else(
            pc.greater_equal(pc.utf8_length(self.plain), stem_length or 1), terms, None
        )

    def where(self, mask: pa.Array) -> np.ndarray:
        """Return the positions of all occurrences of the distinct words selected by ``mask``."""
        return np.flatnonzero(mask.to_numpy(zero_copy_only=False).take(self.spelling))

    def near(self, positions: np.ndarray, target_positions: np.ndarray) -> np.ndarray:
        """Return whether each position has a target within ``PROXIMITY_WINDOW_WORDS`` words in the same text.

        ``target_positions`` must be sorted.
        """
        start = np.maximum(
            positions - PROXIMITY_WINDOW_WORDS, self.bounds[self.text[positions]]
        )
        end = np.minimum(
            positions + PROXIMITY_WINDOW_WORDS + 1,
            self.bounds[self.text[positions] + 1],
        )
        return np.searchsorted(target_positions, start) < np.searchsorted(
            target_positions, end
        )

    def total(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count or total weight of the words at ``positions`` for each text."""
        return np.bincount(self.text[positions], weights, len(self.counts))

    def rate(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return ``total`` divided by each text's word count."""
        return self.total(positions, weights) / np.maximum(self.counts, 1)


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct words and stems of each text."""
    words = _WordBatch(texts)
    terms = pc.dictionary_encode(
        pa.concat_arrays(
            [words.terms(stem_length) for stem_length in LEXICONS.values()]
        )
    )
    term_ids = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(LEXICONS), -1)[:, words.spelling]
    )
    text_term_keys, _ = count_values((words.text << 32 | term_ids)[term_ids >= 0])
    return as_lists(
        terms.dictionary.take(text_term_keys & 0xFFFFFFFF),
        lengths_to_offsets(np.bincount(text_term_keys >> 32, minlength=len(texts))),
    )


def extract_dense_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using the row of lexicon weights selected by ``folds``.

    All features are 0 for a text with no words.
    """
    words = _WordBatch(texts)
    pronoun_positions = words.where(pc.is_in(words.plain, pa.array(SECOND_PERSON)))
    columns = []
    proximity_scores = np.zeros(len(texts))
    for stem_length in LEXICONS.values():
        term_indices = pc.index_in(
            words.terms(stem_length), pa.array(lexicon.terms, pa.string())
        )
        hits = words.where(term_indices.is_valid())
        weights = lexicon.weights[
            folds[words.text[hits]], term_indices.take(words.spelling[hits]).to_numpy()
        ]
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, words.text[hits], weights)
        columns += [words.rate(hits, weights), words.total(hits, weights), max_weights]
        proximity_scores += words.total(
            hits, weights * words.near(hits, pronoun_positions)
        )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.spellings), pc.greater(pc.utf8_length(words.plain), 1)
    )
    has_emphasis_mark = pc.match_substring_regex(words.spellings, "[!?]")
    style_rates = [
        words.rate(words.where(mask))
        for mask in (is_all_caps, has_emphasis_mark, words.obfuscated)
    ]
    return np.column_stack(
        [*columns, words.rate(pronoun_positions), proximity_scores, *style_rates]
    )
