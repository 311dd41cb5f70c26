"""Encode text with a `tokenizers` tokenizer file, tokenizing each distinct word only once."""

import json
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from yearling.llm.arrays import from_list_array, to_binary_array, to_list_array
from yearling.llm.text import Words, chunk_slices, utf8_bytes

REMEMBERED_BYTES = 48 * 2**20

# Pipeline of a lowercasing tokenizer with an end-of-word suffix. It drops whitespace and ends a
# word where punctuation follows a letter, so splitting a text there does not change its token ids.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"
# Matches words that the pipeline above only lowercases.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORDS_PER_LINE = 128

_SPACE, _LETTER, _PUNCTUATION = 1, 2, 3
# Exclude "|" because it follows a letter in special tokens such as <|endoftext|>.
_KIND_OF = (
    dict.fromkeys(string.whitespace, _SPACE)
    | dict.fromkeys(string.ascii_letters, _LETTER)
    | dict.fromkeys(string.punctuation.replace("|", ""), _PUNCTUATION)
)
_KINDS = bytes(_KIND_OF.get(chr(byte), 0) for byte in range(256))


class TextEncoder:
    """Encoder whose token ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    The tokenizer definition is serialized with the object, so executors do not need the file.
    Falls back to encoding whole texts unless the tokenizer is known to support per-word encoding.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.wordwise = _supports_per_word_encoding(config)
        vocabulary = config["model"]["vocab"] if self.wordwise else {}
        self._word_ends = np.array(
            [i for tok, i in vocabulary.items() if tok.endswith(_WORD_END)]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if not self.wordwise:
            return self._encode_each(texts.fill_null(""))
        data, offsets = utf8_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        trimmed_words = pc.ascii_ltrim_whitespace(words.dictionary.cast(pa.string()))
        ids, id_offsets = from_list_array(
            self._look_up(trimmed_words).take(words.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer:
        """A tokenizer with the same model but no regex steps, which dominate the runtime."""
        tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        return tokenizer

    def _forget(self) -> None:
        """Reset the cache to the empty word. `_places` maps sorted `_hashes` to word indices."""
        self._words, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._places = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        hashes = Words.whole(words).hashes()
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        cache_indices = self._places.take(slots, mode="clip")
        is_new = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._hashes = np.insert(self._hashes, slots[is_new], hashes[is_new])
        self._places = np.insert(self._places, slots[is_new], cache_indices[is_new])
        input_order_indices = np.empty_like(cache_indices)
        input_order_indices[order] = cache_indices
        return self._ids.take(input_order_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        lowercased = pc.utf8_lower(words.filter(is_plain)).to_pylist()
        starts = range(0, len(lowercased), _WORDS_PER_LINE)
        lines = [
            " ".join(lowercased[start : start + _WORDS_PER_LINE]) for start in starts
        ]
        encoded = self._plain_tokenizer.encode_batch_fast(
            lines, add_special_tokens=False
        )
        ids = np.fromiter(chain.from_iterable(line.ids for line in encoded), np.int32)
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        id_arrays = [
            self._encode_each(words.filter(~is_plain)),
            to_list_array(ids, np.append(0, ends)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        batches = (
            encode(texts[c].to_pylist(), add_special_tokens=False)
            for c in chunk_slices(texts)
        )
        return pa.array(
            [encoding.ids for batch in batches for encoding in batch],
            pa.list_(pa.int32()),
        )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, whitespace, and punctuation after a letter."""
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] == _SPACE) | (
        (kinds[1:] == _PUNCTUATION) & (kinds[:-1] == _LETTER)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_per_word_encoding(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORDWISE_SPLITTERS
        and model.get("end_of_word_suffix") == _WORD_END
        and all(
            byte + _WORD_END in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not model.get("dropout")
        and not model.get("ignore_merges")
        and not any(
            token["single_word"] or token["normalized"] for token in added_tokens
        )
        and len(_word_boundaries(*utf8_bytes(contents))) == len(added_tokens) + 1
    )
