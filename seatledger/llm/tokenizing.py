"""Encode text with ``tokenizers``, caching token ids per word when that gives identical results."""

from __future__ import annotations

import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seatledger.llm.texts import Texts

# Word cache capacity per encoder; each entry takes about 130 bytes.
MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 64

# Normalizers that process each word independently, and pre-tokenizers that drop whitespace.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_LEVEL_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Latin, Greek and Cyrillic letters followed by punctuation. The steps above normalize such a word
# character by character and split it into these two capture groups.
PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]*)([.,;:!?]*)")


class Encoder:
    """Encodes texts as little-endian token ids, two bytes each if the vocabulary allows.

    The ids always match ``Tokenizer.encode(text, add_special_tokens=False)`` with truncation and
    padding disabled. A tokenizer that drops whitespace encodes a word the same way in any context,
    so its output is assembled from a per-word cache, which is many times faster. Any other
    tokenizer encodes each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        max_id = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._spelling = (
            self._plain_spelling()
            if _supports_word_cache(json.loads(tokenizer_json))
            else None
        )
        self._words: dict[bytes, bytes] = {}

    def __reduce__(self):
        """Pickle only the tokenizer JSON.

        A broadcast encoder is rebuilt once per worker and freed when the job ends.
        """
        return Encoder, (self._definition,)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the serialized token ids of each UTF-8 text."""
        if self._spelling is None:
            return [self._encode(text) for text in texts]
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._words.get
        ids = [get_cached(word) or self._learn(word) for word in distinct_words]
        encoded = Texts.of(pa.array(ids, pa.large_binary()).take(words.indices))
        return list(Texts(encoded.data, encoded.offsets[word_lists.offsets.to_numpy()]))

    def _learn(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(self._words) < MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._words[word] = ids
        return ids

    def _encode(self, data: bytes) -> bytes:
        """Encode one text. Plain words go directly to the model, which halves their cost."""
        text = data.decode(errors="replace")
        if self._spelling and (match := PLAIN_WORD_PATTERN.fullmatch(text)):
            pieces = [
                piece.translate(self._spelling) for piece in match.groups() if piece
            ]
            ids = [
                token.id for piece in pieces for token in self._model.tokenize(piece)
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.id_type.char}", *ids)

    def _plain_spelling(self) -> dict[int, str]:
        """Map each plain-word character to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalize = str if normalizer is None else normalizer.normalize_str
        characters = filter(PLAIN_WORD_PATTERN.fullmatch, map(chr, range(0x500)))
        return {
            ord(char): pre_tokenizer.pre_tokenize_str(normalize(char))[0][0]
            for char in characters
        }


def _supports_word_cache(config: dict) -> bool:
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": False,
    }
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
        and any(step in _WORD_LEVEL_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(
            byte_level_config.items() <= step.items() for step in pre_tokenizers[1:]
        )
        and all(
            token.split() == [token] and not PLAIN_WORD_PATTERN.fullmatch(token)
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])
