"""SentencePiece encoding and decoding with the unigram model (Kudo, ACL 2018).

Viterbi search over all matches in a double-array trie finds the most probable sequence of pieces. Texts are split
into chunks at boundaries that no piece can cross. Chunks are deduplicated per batch and the search is vectorised.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, explode

from lauter.llm.arrays import (
    Spans,
    Texts,
    configure_workers,
    apply_arrow_udf,
    prefix_sums,
)
from lauter.llm.trie import NOWHERE, ROOT, build_trie
from lauter.llm.vocabulary import SPACE_MARKER, Piece

# A character that needs byte fallback scores this much lower than the rarest piece.
FALLBACK_PENALTY = 10.0
REPLACEMENT = "�".encode()
# Segments with no restart point for longer than this, such as horizontal rules, are too rare to vectorise.
LONG_SEGMENT_BYTES = 128
# Input size per search call. Bounded because the search needs over 100 times the memory of its input.
SEARCH_BYTES = 128 << 10


class UnigramTokenizer:
    """A lossless tokenizer: decoding an encoded text reproduces it exactly.

    Texts are not normalised. One leading space is added so that the first word is tokenized like the others. A
    character without a piece falls back to its UTF-8 bytes. So does a literal space marker in the text, which would
    otherwise decode as a space.
    """

    def __init__(self, pieces: Sequence[Piece]) -> None:
        surfaces = [_decode_piece(piece) for piece in pieces]
        text_ids = {
            surfaces[piece_id]: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == "text"
        }
        byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == "byte"
        }
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
        self.trie, _ = build_trie(text_ids)
        self.byte_ids = np.array([byte_ids[code] for code in range(256)])
        self.sizes = np.array([len(surface) for surface in surfaces])
        self.scores = np.array([piece.log_score for piece in pieces], float)
        self.scores[self.byte_ids] = _is_utf8_start_byte(np.arange(256)) * (
            self.scores.min() - FALLBACK_PENALTY
        )
        self.surfaces = pa.array([*surfaces, REPLACEMENT], pa.large_binary())
        self.separable = _build_split_table(text_ids)

    def with_ids(
        self, docs: DataFrame, text_column: str = "text", name: str = "token_ids"
    ) -> DataFrame:
        """Add a column of piece ids: null for null text, and an empty array for empty text.

        Ties between equally probable sequences go to the longer last piece. Rows are encoded independently, without
        truncation or a shuffle, so duplicate rows get the same ids and empty input gives empty output. Other columns
        pass through.
        """
        return docs.withColumn(
            name,
            apply_arrow_udf(docs.sparkSession, self.encode, "array<int>", text_column),
        )

    def with_text(
        self, docs: DataFrame, ids_column: str = "token_ids", name: str = "text"
    ) -> DataFrame:
        """Add a column of decoded text: null for a null array, and an empty string for an empty array.

        Control pieces are skipped. Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
        """
        configure_workers(docs.sparkSession)

        @arrow_udf("string")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return self.decode(ids)

        # The explode stops Spark from re-encoding the texts if the ids have just been computed.
        return docs.withColumn(ids_column, explode(array(ids_column))).withColumn(
            name, decode_udf(ids_column)
        )

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        strings = strings.cast(pa.string())
        texts = Texts.of(
            pc.if_else(
                pc.equal(strings, ""),
                strings,
                pc.binary_join_element_wise("", strings, " "),
            )
        )
        chunks = self._units(texts)
        distinct, inverse = texts.distinct(chunks)
        encoded = pa.concat_arrays(
            list(map(self._best_paths, distinct.slices(SEARCH_BYTES)))
        ).take(inverse)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(chunks.offsets), encoded.values, mask=strings.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        flat_ids = ids.flatten().fill_null(NOWHERE).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.sizes))
        pieces = Texts.of(
            self.surfaces.take(np.where(in_vocab, flat_ids, len(self.sizes)))
        )
        bounds = pieces.offsets[
            prefix_sums(pc.list_value_length(ids).fill_null(0).to_numpy())
        ].tolist()
        texts = [
            pieces.data[start:end].removeprefix(b" ").decode(errors="replace")
            for start, end in pairwise(bounds)
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _units(self, texts: Texts) -> Spans:
        """Split texts into chunks that no piece can cross, typically words with their leading spaces."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self.separable[
            texts.codes[:-1].astype(np.uint16) << 8 | texts.codes[1:]
        ]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
        )

    def _matches(self, chunks: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every matching piece, with byte fallback for out-of-vocabulary characters."""
        codes = chunks.codes
        chunk_ends = np.repeat(chunks.offsets[1:], np.diff(chunks.offsets))
        is_boundary = np.append(_is_utf8_start_byte(codes), True)
        is_piece = np.zeros(len(codes), bool)
        char_starts = starts = np.flatnonzero(is_boundary[:-1])
        states = np.full(len(starts), ROOT)
        depth = 0
        matches = []
        while len(starts):
            states = self.trie.step(states, codes[starts + depth])
            depth += 1
            active = np.flatnonzero(states != NOWHERE)
            starts, states = starts[active], states[active]
            ids = self.trie.value[states]
            terminal = np.flatnonzero(ids != NOWHERE)
            matches.append((starts[terminal], ids[terminal]))
            in_bounds = np.flatnonzero(starts + depth < chunk_ends[starts])
            starts = starts[in_bounds]
            states = states[in_bounds]

        char_sizes = np.zeros(len(codes), np.int64)
        char_sizes[char_starts] = np.diff(char_starts, append=len(codes))
        for size, (starts, _) in enumerate(matches[:4], 1):
            is_piece[starts[char_sizes[starts] == size]] = True
        fallback_positions = np.flatnonzero(
            np.repeat(~is_piece[char_starts], char_sizes[char_starts])
        )
        matches.append((fallback_positions, self.byte_ids[codes[fallback_positions]]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _best_paths(self, chunks: Texts) -> pa.ListArray:
        """Run Viterbi search, restarting at positions that no match crosses, as every path passes through them."""
        starts, ids = self._matches(chunks)
        positions = np.arange(len(chunks.data) + 1)
        max_ends = np.zeros(len(positions), np.int64)
        np.maximum.at(max_ends, starts + 1, starts + self.sizes[ids])
        is_restart = np.maximum.accumulate(max_ends) == positions
        steps = (positions - np.maximum.accumulate(positions * is_restart))[starts]
        last_piece = self._last_pieces(starts, ids, steps, len(positions))
        on_path = self._trace_back(last_piece, is_restart)
        return pa.ListArray.from_arrays(
            np.cumsum(on_path)[chunks.offsets], last_piece[on_path]
        )

    def _last_pieces(
        self, starts: np.ndarray, ids: np.ndarray, steps: np.ndarray, n_positions: int
    ) -> np.ndarray:
        """Run the Viterbi forward pass and return the last piece of the best path to each position.

        ``steps`` is each match's offset from its restart point.
        """
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        bounds = prefix_sums(np.bincount(steps)[:LONG_SEGMENT_BYTES]).tolist()
        best_scores = np.full(n_positions, -np.inf)
        last_piece = np.zeros(n_positions, np.int32)
        for step, (lo, hi) in enumerate(pairwise(bounds)):
            start = starts[order[lo:hi]]
            piece = ids[order[lo:hi]]
            end = start + self.sizes[piece]
            score = self.scores[piece] + (best_scores[start] if step else 0)
            improved = np.flatnonzero(score > best_scores[end])
            best_scores[end[improved]], last_piece[end[improved]] = (
                score[improved],
                piece[improved],
            )

        remaining = order[bounds[-1] :]
        sizes = self.sizes.data
        scores = self.scores.data
        best_view = best_scores.data
        piece_view = last_piece.data
        for start, piece in zip(starts[remaining].data, ids[remaining].data):
            end = start + sizes[piece]
            score = scores[piece] + best_view[start]
            if score > best_view[end]:
                best_view[end], piece_view[end] = score, piece
        return last_piece

    def _trace_back(self, last_piece: np.ndarray, is_restart: np.ndarray) -> np.ndarray:
        """Backtrack along the best paths and return a mask of the positions where their pieces end."""
        on_path = np.zeros(len(last_piece), bool)
        ends = np.flatnonzero(is_restart)[1:]
        for _ in range(LONG_SEGMENT_BYTES):
            on_path[ends] = True
            ends = ends - self.sizes[last_piece[ends]]
            ends = ends[~is_restart[ends]]
        for end in ends.tolist():
            while not is_restart[end]:
                on_path[end] = True
                end -= self.sizes.item(last_piece.item(end))
        return on_path


def _decode_piece(piece: Piece) -> bytes:
    if piece.kind == "text":
        return piece.spelling.replace(SPACE_MARKER, " ").encode()
    if piece.kind == "byte":
        return bytes([int(piece.spelling.strip("<>"), 16)])
    return REPLACEMENT if piece.kind == "unknown" else b""


def _build_split_table(surfaces: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split.

    Entry ``256 * a + b`` is true if byte ``b`` starts a character and never follows byte ``a`` in any piece.
    """
    separable = np.tile(_is_utf8_start_byte(np.arange(256)), 256)
    separable[[256 * a + b for surface in surfaces for a, b in pairwise(surface)]] = (
        False
    )
    return separable


def _is_utf8_start_byte(codes: np.ndarray) -> np.ndarray:
    return codes & 0xC0 != 0x80
