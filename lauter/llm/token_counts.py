"""Greedy WordPiece token counting in linear time (Song et al., "Fast WordPiece Tokenization", EMNLP 2021).

Each word is scanned once against the vocabulary trie. When the next byte has no transition, a failure link skips the
pieces that longest-match-first would have emitted so far. Only their count is stored, so tokens are never built.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lauter.llm.arrays import Texts, apply_arrow_udf, prefix_sums
from lauter.llm.columns import expand_struct
from lauter.llm.trie import NOWHERE, ROOT, build_trie
from lauter.llm.vocabulary import SPACE_MARKER, Piece

# Words never contain spaces, so a space can mark word-initial pieces in the trie.
WORD_START = b" "
# Longer words are too rare to benefit from vectorized scanning.
LONG_WORD_BYTES = 256


class TokenCounter:
    """Counts tokens in whitespace-delimited words: one ``initial`` piece, then any ``continuation`` pieces."""

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]) -> None:
        keys = {WORD_START + piece.encode() for piece in initial if piece} | {
            piece.encode() for piece in continuation
        }
        keys -= {b"", WORD_START}
        self.trie, states = build_trie(dict.fromkeys([WORD_START, *sorted(keys)], 0))
        self.start = states[WORD_START]

        failure_links: dict[bytes, tuple[bytes, int]] = {}
        for prefix in states:
            if prefix in keys:
                failure_links[prefix] = b"", 1
                continue
            suffix, n_popped = prefix[:-1], 0
            while suffix in failure_links and prefix not in failure_links:
                suffix, link_pops = failure_links[suffix]
                n_popped += link_pops
                if suffix + prefix[-1:] in states:
                    failure_links[prefix] = suffix + prefix[-1:], n_popped

        # ``closing`` counts the tokens left to emit when a word ends in a state; negative if the rest has no match.
        self.failure, self.popped, self.closing = np.full(
            (3, len(self.trie.base)), NOWHERE
        )
        self.closing[ROOT] = 0
        for prefix, (suffix, n_popped) in failure_links.items():
            state, target = states[prefix], states[suffix]
            self.failure[state], self.popped[state] = target, n_popped
            if self.closing[target] >= 0:
                self.closing[state] = n_popped + self.closing[target]

    @classmethod
    def of_word_pieces(
        cls, pieces: Sequence[str], marker: str = "##"
    ) -> "TokenCounter":
        """Build a counter from a WordPiece vocabulary whose continuation pieces are prefixed with ``marker``."""
        continuation = [
            piece.removeprefix(marker) for piece in pieces if piece.startswith(marker)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(marker)], continuation
        )

    @classmethod
    def of_sentence_pieces(cls, pieces: Sequence[Piece]) -> "TokenCounter":
        """Build a counter from a SentencePiece vocabulary. Words start with a space-prefixed or one-character piece."""
        tokens = [
            piece.spelling
            for piece in pieces
            if piece.kind == "text" and SPACE_MARKER not in piece.spelling[1:]
        ]
        continuation = [token for token in tokens if token[0] != SPACE_MARKER]
        initial = [token[1:] for token in tokens if token[0] == SPACE_MARKER]
        return cls(
            initial + [token for token in continuation if len(token) == 1], continuation
        )

    def __call__(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_tokens`` and ``n_unknown``; all are 0 for a null or empty text.

        A word that greedy matching cannot tokenize is unknown and counts as one token. Words and texts may have any
        length. Rows are processed independently without a shuffle, so duplicate rows get identical counts and empty
        input returns an empty DataFrame. Other columns are preserved.
        """
        schema = "n_words long, n_tokens long, n_unknown long"
        return expand_struct(
            docs, apply_arrow_udf(docs.sparkSession, self.count, schema, text_column)
        )

    def count(self, strings: pa.Array) -> pa.Array:
        """Count the words, tokens and unknown words in each text."""
        texts = Texts.of(strings)
        words = texts.runs()
        distinct_words, inverse_idx = texts.distinct(words)
        states, n_popped = self._read(distinct_words)
        is_unknown = (states == NOWHERE) | (self.closing[states] < 0)
        token_counts = np.where(is_unknown, 1, n_popped + self.closing[states])
        totals = [
            np.diff(prefix_sums(values[inverse_idx])[words.offsets])
            for values in (token_counts, is_unknown)
        ]
        return pa.StructArray.from_arrays(
            [words.counts, *totals], ["n_words", "n_tokens", "n_unknown"]
        )

    def _read(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's final trie state and the number of pieces popped by failure links."""
        positions = words.offsets[:-1].copy()
        ends = words.offsets[1:]
        states = np.full(len(positions), self.start)
        n_popped = np.zeros(len(positions), np.int64)
        is_long = ends - positions > LONG_WORD_BYTES
        for word_idx in np.flatnonzero(is_long):
            states[word_idx], n_popped[word_idx] = self._read_one(
                words.data[positions[word_idx] : ends[word_idx]]
            )
        active_idx = np.flatnonzero(~is_long)
        while len(active_idx):
            state = states[active_idx]
            next_state = self.trie.step(state, words.codes[positions[active_idx]])
            is_mismatch = next_state == NOWHERE
            states[active_idx] = np.where(is_mismatch, self.failure[state], next_state)
            n_popped[active_idx] += is_mismatch * self.popped[state]
            positions[active_idx] += ~is_mismatch
            active_idx = active_idx[
                (positions[active_idx] < ends[active_idx])
                & (states[active_idx] != NOWHERE)
            ]
        return states, n_popped

    def _read_one(self, word: bytes) -> tuple[int, int]:
        base = self.trie.base.data
        check = self.trie.check.data
        state = self.start
        n_popped = 0
        for byte in word:
            while check[base[state] + byte] != state:
                n_popped = n_popped + self.popped.item(state)
                state = self.failure.item(state)
                if state == NOWHERE:
                    return state, n_popped
            state = base[state] + byte
        return state, n_popped
