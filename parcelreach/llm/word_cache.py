"""Cache token ids per distinct word, since nearly all words in a corpus are repeats."""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelreach.llm.batches import unflatten_bytes, flatten_bytes

MAX_CACHE_BYTES = 48 << 20

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# UTF-8 lead bytes of all characters that count as whitespace under any definition.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """Word-level tokenization cache that evicts the newer half of its entries when it exceeds ``max_bytes``.

    Texts are split before the last whitespace character preceding a word, and between a letter and a full stop or
    comma. The result is exact for any tokenizer that also splits at these boundaries.
    """

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, encode_words: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each UTF-8 text, calling ``encode_words`` only for cache misses."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_candidates = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary[space_candidates] = (
            _IS_SPACE[data[space_candidates]]
            & ~_IS_SPACE_LEAD_BYTE[data[space_candidates + 1]]
        )
        punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation_idx] = _IS_LETTER[data[punctuation_idx - 1]]
        # Don't split at the last byte of a text, since the lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        token_ids = self._look_up(words.dictionary, encode_words).take(words.indices)
        return concat_lists(token_ids, np.searchsorted(boundaries, offsets))

    def _look_up(
        self, words: pa.Array, encode_words: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Keep the oldest entries, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Building the hash table on the small batch and probing with the large cache is cheaper than the reverse.
        batch_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        if len(new_words := words.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
            new_ids = encode_words(
                [word.decode(errors="replace") for word in new_words.to_pylist()]
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
            pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
