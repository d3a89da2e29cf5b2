"""Grid partitioning of a corpus's word pairs (bigrams).

The vocabulary is hash-partitioned into *slices*. Each pair is assigned to a grid *cell*: the row is its first word's
slice and the column is its second word's. A cell needs only those two vocabulary slices, and the pairs of a very
frequent word are spread across a whole row and column, which limits skew.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum slice count at which a task sends data directly to every cell of the grid.
DIRECT_SLICES = 32

_CHUNK_BYTES = 12_000_000


class Pairs(NamedTuple):
    """Dictionary-encoded bigrams. Pair ``i`` is ``contexts[context[i]]`` followed by ``words[word[i]]``."""

    contexts: pa.Array
    words: pa.Array
    context: np.ndarray
    word: np.ndarray

    def select(self, selection: np.ndarray) -> Pairs:
        """Return the selected pairs, dropping unused dictionary entries."""
        contexts, context_idx = np.unique(self.context[selection], return_inverse=True)
        words, word_idx = np.unique(self.word[selection], return_inverse=True)
        return Pairs(
            self.contexts.take(contexts),
            self.words.take(words),
            context_idx.astype("i4"),
            word_idx.astype("i4"),
        )

    def keys(self) -> np.ndarray:
        return self.context.astype(np.int64) * len(self.words) + self.word

    def counted(self, weights: np.ndarray | None = None) -> tuple[Pairs, np.ndarray]:
        """Return the distinct pairs in ascending order and their counts, optionally weighted."""
        if weights is None:
            keys, counts = np.unique(self.keys(), return_counts=True)
        else:
            keys, inverse = np.unique(self.keys(), return_inverse=True)
            counts = np.bincount(inverse, weights).astype(np.int64)
        context_idx, word_idx = np.divmod(keys, len(self.words))
        return (
            Pairs(
                self.contexts,
                self.words,
                context_idx.astype("i4"),
                word_idx.astype("i4"),
            ),
            counts,
        )

    def cells(self, slices: int) -> np.ndarray:
        row = _hash_to_slices(self.contexts, slices)
        column = (
            row if self.words is self.contexts else _hash_to_slices(self.words, slices)
        )
        return row[self.context] * slices + column[self.word]


def get_hub_count(slices: int) -> int | None:
    return slices if slices > DIRECT_SLICES else None


def _hash_to_slices(words: pa.Array, slices: int) -> np.ndarray:
    return (
        np.fromiter(map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64)
        % slices
    ).astype(np.int32)


def dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a sorted dictionary of the distinct words and each input word's index in it."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), dtype=np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def concatenate(parts: Sequence[Pairs]) -> Pairs:
    """Concatenate the pairs in order, re-encoding them against shared sorted dictionaries."""

    def unify_dictionaries(
        dictionaries: Sequence[pa.Array], indices: Sequence[np.ndarray]
    ) -> tuple[pa.Array, np.ndarray]:
        unified, positions = dictionary_encode(pa.concat_arrays(dictionaries))
        index_maps = np.split(
            positions, np.cumsum([len(dictionary) for dictionary in dictionaries])[:-1]
        )
        return unified, np.concatenate(
            [index_map[idx] for index_map, idx in zip(index_maps, indices, strict=True)]
        )

    contexts, context_idx = unify_dictionaries(
        [part.contexts for part in parts], [part.context for part in parts]
    )
    words, word_idx = unify_dictionaries(
        [part.words for part in parts], [part.word for part in parts]
    )
    return Pairs(contexts, words, context_idx, word_idx)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches into chunks small enough to tokenise at once."""
    for batch in filter(len, batches):
        end_offsets = pc.binary_length(batch["text"]).to_numpy().cumsum(dtype=np.int64)
        split_points = np.searchsorted(
            end_offsets,
            np.linspace(0, end_offsets[-1], end_offsets[-1] // _CHUNK_BYTES + 2)[1:-1],
        )
        bounds = np.unique(np.r_[0, split_points, len(batch)])
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def tokenise(texts: pa.Array) -> tuple[Pairs, np.ndarray]:
    """Return each token paired with its predecessor, and the token count of each text.

    Texts are split on ASCII whitespace, with A to Z lower-cased. An empty string is appended as the end-of-text token
    and also serves as the context of a text's first token.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    words, word_idx = dictionary_encode(tokens.flatten().cast(pa.binary()))
    return (
        Pairs(words, words, np.roll(word_idx, 1), word_idx),
        tokens.value_lengths().to_numpy(),
    )
