"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from sidewatch.llm.words import hash_each, split_words

REMEMBERED_WORDS = 1 << 20

_IDS = pa.large_list(pa.uint32())
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 256


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding.

    Args:
        tokenizer_file: The tokenizer's JSON file. Loaded eagerly, so the encoder can be sent to executors.
        by_word: Encode each distinct word once and cache its token ids, which is many times faster.
            The output is identical as long as the tokenizer splits on whitespace and discards it.

    Attributes:
        largest_id: The maximum token id the encoder can produce.

    Raises:
        ValueError: ``by_word`` is set, but the tokenizer encodes whitespace.
    """

    def __init__(self, tokenizer_file: str, by_word: bool):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._by_word = by_word
        self._forget()
        if by_word:
            sample = b" It's  two\twords,\nor 10 "
            expected = self._encode_each([sample]).values
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            if not np.array_equal(self.encode(pa.array([sample]))[0], expected):
                raise ValueError(
                    "This tokenizer encodes white space, so it can't work word by word."
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and ``len(texts) + 1`` offsets."""
        if not self._by_word:
            encoded = self._encode_each(_as_bytes(texts))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = split_words(texts)
        dict_array = words.tokens.dictionary_encode()
        encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.bounds]

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return token ids for distinct words. Cache entries are looked up by hash and verified by value."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        hashes = hash_each(words)
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        misses = misses[np.argsort(hashes[misses])]
        entries[misses] = len(self._words) + np.arange(len(misses))

        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(_as_bytes(words.take(misses)))]
        )
        return self._ids.take(entries)

    def _encode_words(self, words: Sequence[bytes]) -> pa.LargeListArray:
        """Encode words in newline-delimited batches to amortize the tokenizer's per-text overhead."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [
            b"\n".join([*words[start : start + _WORDS_PER_TEXT], b""])
            for start in starts
        ]
        ids = self._encode_each(texts).values.to_numpy()
        delimiters = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        offsets = np.append(0, delimiters - np.arange(len(words)))
        return pa.LargeListArray.from_arrays(offsets, np.delete(ids, delimiters))

    def _encode_each(self, texts: Sequence[bytes]) -> pa.LargeListArray:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already uses every core.
        chunks = [pa.array([], _IDS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)

    def _forget(self) -> None:
        """Reset the cache to a max-hash sentinel that matches no word and keeps lookups in bounds."""
        self._words, self._ids = pa.array([b""], pa.large_binary()), pa.array(
            [[]], _IDS
        )
        self._hashes, self._entries = np.array([2**64 - 1], np.uint64), np.array([0])


def _as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
