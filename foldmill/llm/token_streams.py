"""Tokenize the tags and words of a group of pages into one stream and find substrings shared across pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foldmill.llm.batches import is_run_start


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` symbols using prefix doubling (Manber and Myers 1993).

    Returns the sorted suffixes, with ties broken by position, and their ranks. Adjacent suffixes have the same rank
    if and only if they share a prefix of at least `depth` symbols. `symbols` are zero-based integer codes.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(is_run_start(keys[order]))
        prefix_length += step
    sorted_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


class TokenStream:
    """Concatenated page tokens. A phrase is an n-gram of `phrase_tokens` tokens in one page, keyed by a 64-bit hash.

    Any substring of at least that length shared by k pages is covered by phrases shared by k pages.
    """

    def __init__(self, block_lists: pa.ListArray, phrase_tokens: int):
        blocks = block_lists.flatten()
        block_strings = pc.binary_join_element_wise(
            blocks.field("tags"), blocks.field("text"), " "
        )
        token_lists = pc.split_pattern(block_strings, " ")
        encoded_tokens = token_lists.flatten().dictionary_encode()
        self._length = phrase_tokens
        self._blocks = len(blocks)
        self._symbols = encoded_tokens.indices.to_numpy()
        self._block = pc.list_parent_indices(token_lists).to_numpy()
        self._page = pc.list_parent_indices(block_lists).to_numpy()[self._block]
        self._starts_phrase = (
            np.append(self._page, np.full(phrase_tokens - 1, -1))[phrase_tokens - 1 :]
            == self._page
        )
        vocabulary = encoded_tokens.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self._symbols
        ].view(np.int64)
        self._phrases = hashes
        for shift in range(1, phrase_tokens):
            self._phrases = self._phrases * 0x100000001B3 + np.roll(hashes, -shift)

    def shared_phrases(self, min_pages: float) -> np.ndarray:
        """Return the phrases that occur on at least `min_pages` distinct pages, using suffix array intervals."""
        suffixes, ranks = suffix_array(self._symbols, self._length)
        is_full_phrase = self._starts_phrase[suffixes]
        suffixes = suffixes[is_full_phrase]
        ranks = ranks[is_full_phrase]
        pages_per_rank = np.bincount(ranks[is_run_start(ranks, self._page[suffixes])])
        return self._phrases[
            suffixes[is_run_start(ranks) & (pages_per_rank[ranks] >= min_pages)]
        ]

    def page_counts(self, phrases: pa.Array) -> np.ndarray:
        """Count the distinct pages that contain each phrase."""
        positions, phrase_indices = self._find(phrases)
        return np.bincount(
            np.unique(phrase_indices << 32 | self._page[positions]) >> 32,
            minlength=len(phrases),
        )

    def block_coverage(
        self, phrases: pa.Array, frequencies: np.ndarray, min_coverage: float
    ) -> np.ndarray:
        """Return each block's highest f such that phrases with frequency >= f cover `min_coverage` of its tokens."""
        positions, phrase_indices = self._find(phrases)
        token_scores = np.zeros(len(self._symbols))
        for shift in range(self._length):
            token_scores[positions + shift] = np.maximum(
                token_scores[positions + shift], frequencies[phrase_indices]
            )
        covered = np.flatnonzero(token_scores)
        covered = covered[np.lexsort((-token_scores[covered], self._block[covered]))]
        block_ids = self._block[covered]
        required_tokens = np.ceil(
            min_coverage * np.bincount(self._block, minlength=self._blocks)
        )
        is_cutoff = (
            np.arange(len(covered)) - np.searchsorted(block_ids, block_ids) + 1
            == required_tokens[block_ids]
        )
        block_scores = np.zeros(self._blocks)
        block_scores[block_ids[is_cutoff]] = token_scores[covered[is_cutoff]]
        return block_scores

    def _find(self, phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        phrase_indices = (
            pc.index_in(self._phrases, phrases)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        positions = np.flatnonzero((phrase_indices >= 0) & self._starts_phrase)
        return positions, phrase_indices[positions]
