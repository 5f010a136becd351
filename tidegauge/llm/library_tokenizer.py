"""Batch text encoding with a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidegauge.llm.batches import as_lists, lengths_to_offsets, unpack
from tidegauge.llm.pieces import PieceEncoder

# The file size is capped because the tokenizer is broadcast.
MAX_TOKENIZER_BYTES = 64 << 20
_PIECES_PER_CALL = 512


class LibraryTokenizer:
    """A tokenizer that adds no special tokens and treats special-token strings in the input as plain text."""

    def __init__(self, path: str) -> None:
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} has more than {MAX_TOKENIZER_BYTES} bytes")
        self._definition = Path(path).read_text(encoding="utf-8")
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.largest_id = max(vocabulary.values())
        self._is_plain_byte_level = _is_plain_byte_level(json.loads(self._definition))
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. For plain byte-level tokenizers, encodings are cached per word."""
        if self._is_plain_byte_level:
            return self._by_piece(texts)
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_piece(self) -> PieceEncoder:
        return PieceEncoder(self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = (
            strings[start : start + _PIECES_PER_CALL]
            for start in range(0, len(strings), _PIECES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches), np.int32
        )
        return as_lists(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), unpack(pieces)[1]
            ),
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer uses the standard ByteLevel regex and its tokens reproduce the input bytes exactly."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not alters_text
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )
