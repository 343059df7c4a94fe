"""SentencePiece encoding as a best-path (Viterbi) problem in max-plus algebra.

Every piece that matches in a text is a lattice edge, weighted by its score. For a unigram model, the encoding is the
best path. For a BPE model, it is the unique path on which each pair of adjacent pieces would also result from encoding
that pair's characters in isolation (Berglund and van der Merwe, "Formalizing BPE tokenization", NCMA 2023). Assigning
a weight of negative infinity to all other pairs makes that path the best path as well.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from stallbook.llm.arrays import lengths_to_offsets, chunk_by_size, ranges
from stallbook.llm.merging import MergeRules

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
# A value outside the Unicode range, prepended to each text to mark the start of its path.
START_SENTINEL = 0x110000
# The number of adjacent piece pairs that a task caches, and the number it validates per batch.
KNOWN_PAIRS, TRIED_PAIRS = 2**22, 2**16
# Few texts exceed this many characters, so their pairs are validated up front rather than one step at a time.
LONG_TEXT_THRESHOLD = 64


class Lattice:
    """The piece lattice for a model with byte fallback and no user-defined symbols."""

    def __init__(self, processor: SentencePieceProcessor):
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.unknown = processor.unk_id()
        if self.unknown in self._byte_ids:
            raise ValueError(
                "Only SentencePiece models with byte fallback are supported."
            )
        all_ids = list(range(len(processor)))
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        normal_mask = ~np.any([check(all_ids) for check in special_checks], axis=0)
        pieces = [
            piece if is_normal else ""
            for piece, is_normal in zip(processor.id_to_piece(all_ids), normal_mask)
        ]
        vocab = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}

        self.lengths = np.array([max(len(piece), 1) for piece in pieces])
        self.longest_piece = int(self.lengths.max())
        self.splits_by_words = not any(map(WORD_START.search, vocab))
        self._scores = np.array(processor.get_score(all_ids))
        self._scores[self.unknown] = self._scores.min() - 10

        # A trie of reversed pieces finds the longest match ending at a position. All other matches are its suffixes.
        suffix_nodes = {
            suffix: node
            for node, suffix in enumerate(
                sorted({piece[i:] for piece in vocab for i in range(len(piece))})
            )
        }
        self._trie = pd.Index(
            [
                suffix_nodes.get(suffix[1:], -1) << 32 | ord(suffix[0])
                for suffix in suffix_nodes
            ]
        )
        self._piece_at = np.array([vocab.get(suffix, -1) for suffix in suffix_nodes])
        self._suffixes = _RaggedArray(
            [
                [vocab[p[i:]] for i in range(len(p)) if p[i:] in vocab]
                or [self.unknown]
                for p in pieces
            ]
        )
        self._neighbours = (
            _BpeAdjacency(pieces, vocab, self._scores, self.unknown)
            if _is_bpe(processor)
            else None
        )

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalized texts, returning the concatenated best-path token ids and the token count per text."""
        paths = self.best_paths(texts, np.full(len(texts), self.unknown))
        on_path = np.zeros(len(paths.codes), bool)
        positions = paths.ends
        while len(positions := positions[paths.codes[positions] != START_SENTINEL]):
            on_path[positions] = True
            positions = positions - self.lengths[paths.last[positions]]

        piece_ids = paths.last[on_path]
        code_points = paths.codes[on_path]
        is_unknown = piece_ids == self.unknown
        token_counts = np.where(
            is_unknown,
            1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right"),
            1,
        )
        ids = piece_ids.repeat(token_counts).astype(np.int32)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[is_unknown.repeat(token_counts)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, np.diff(
            lengths_to_offsets(token_counts)[on_path.cumsum()[paths.ends]], prepend=0
        )

    def best_paths(self, texts: Sequence[str], prev_piece_ids: np.ndarray) -> "Paths":
        """Run the Viterbi forward pass, vectorized across texts. `prev_piece_ids` holds the piece before each text."""
        code_points, starts, lengths = _to_code_points(texts)
        longest_ids = self._longest_pieces(code_points)
        paths = Paths(
            code_points,
            starts + lengths,
            np.zeros(len(code_points)),
            np.empty(len(code_points), np.int64),
        )
        paths.last[starts] = prev_piece_ids
        self._try_pairs(
            longest_ids,
            ranges(
                starts + LONG_TEXT_THRESHOLD + 1,
                np.maximum(lengths - LONG_TEXT_THRESHOLD, 0),
            ),
        )

        for step in range(1, lengths.max(initial=0) + 1):
            starts = starts[lengths >= step]
            lengths = lengths[lengths >= step]
            piece_ids, counts = self._suffixes.take(longest_ids[starts + step])
            positions = (starts + step).repeat(counts)
            scores = self.extended(
                paths, positions - self.lengths[piece_ids], piece_ids
            )
            is_best = scores == np.maximum.reduceat(
                scores, counts.cumsum() - counts
            ).repeat(counts)
            paths.scores[positions[is_best]], paths.last[positions[is_best]] = (
                scores[is_best],
                piece_ids[is_best],
            )
        return paths

    def extended(
        self, paths: "Paths", positions: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        """Return the scores of the best paths to `positions` when extended by `piece_ids`."""
        scores = paths.scores[positions] + self._scores[piece_ids]
        if self._neighbours:
            scores[~self._neighbours.allowed(paths.last[positions], piece_ids)] = (
                -np.inf
            )
        return scores

    def border_states(self, before: str, after: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces that can cover the last character of `before`, and how far each extends into `after`."""
        code_points, _, _ = _to_code_points([before + after])
        piece_ids, counts = self._suffixes.take(
            self._longest_pieces(code_points)[len(before) :]
        )
        overhangs = np.arange(len(counts)).repeat(counts)
        covers_last_char = self.lengths[piece_ids] > overhangs
        return piece_ids[covers_last_char], overhangs[covers_last_char]

    def _longest_pieces(self, code_points: np.ndarray) -> np.ndarray:
        longest_ids = np.full(len(code_points), self.unknown)
        ends = np.arange(len(code_points))
        nodes = np.full(len(code_points), -1)
        for depth in range(self.longest_piece):
            nodes = self._trie.get_indexer(nodes << 32 | code_points[ends - depth])
            ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
            piece_ids = self._piece_at[nodes]
            longest_ids[ends[piece_ids >= 0]] = piece_ids[piece_ids >= 0]
        return longest_ids

    def _try_pairs(self, longest_ids: np.ndarray, positions: np.ndarray) -> None:
        if self._neighbours:
            for chunk in chunk_by_size(
                self.lengths[longest_ids[positions]] ** 2, 16 * TRIED_PAIRS
            ):
                right_ids, counts = self._suffixes.take(longest_ids[positions[chunk]])
                left_ids, counts = self._suffixes.take(
                    longest_ids[
                        positions[chunk].repeat(counts) - self.lengths[right_ids]
                    ]
                )
                self._neighbours.allowed(left_ids, right_ids.repeat(counts))


@dataclass(frozen=True)
class Paths:
    """The score and last piece of the best path ending at each character in `codes`. `ends` holds each text's end."""

    codes: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    last: np.ndarray


class _RaggedArray:
    def __init__(self, lists: list[list[int]]):
        self._lengths = np.array([len(values) for values in lists])
        self._starts = lengths_to_offsets(self._lengths)
        self._values = np.concatenate(lists)

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values and the lengths of the lists at `indices`."""
        lengths = self._lengths[indices]
        return self._values[ranges(self._starts[indices], lengths)], lengths


class _BpeAdjacency:
    """Checks which pieces of a BPE model may be adjacent by applying the merge rules to their characters."""

    def __init__(
        self, pieces: list[str], ids: dict[str, int], scores: np.ndarray, unk_id: int
    ):
        ranks = np.unique(-scores, return_inverse=True)[1]
        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        rules = [
            (ids[a], ids[b], ids[a + b], ranks[ids[a + b]])
            for a, b in splits
            if a in ids and b in ids
        ]
        self._merges = MergeRules(rules)
        self._characters = _RaggedArray(
            [
                [ids.get(character, unk_id) for character in piece] or [unk_id]
                for piece in pieces
            ]
        )
        self._forget()

    def allowed(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_indices, pairs = pd.factorize(left_ids << 32 | right_ids)
        if len(self._known) > KNOWN_PAIRS:
            self._forget()
        uncached = np.sort(pairs[self._known[self._known.searchsorted(pairs)] != pairs])
        for start in range(0, len(uncached), TRIED_PAIRS):
            self._learn(uncached[start : start + TRIED_PAIRS])
        return self._verdicts[self._known.searchsorted(pairs)][pair_indices]

    def _learn(self, pairs: np.ndarray) -> None:
        left_ids = pairs >> 32
        right_ids = pairs & 0xFFFFFFFF
        symbols, lengths = self._characters.take(
            np.column_stack([left_ids, right_ids]).ravel()
        )
        merged, counts = self._merges.apply(symbols, lengths[::2] + lengths[1::2])
        is_allowed = (counts == 2) & (
            merged[lengths_to_offsets(counts)[:-1]] == left_ids
        )
        indices = self._known.searchsorted(pairs)
        self._known, self._verdicts = np.insert(self._known, indices, pairs), np.insert(
            self._verdicts, indices, is_allowed
        )

    def _forget(self) -> None:
        self._known, self._verdicts = np.array([np.iinfo(np.int64).max]), np.array(
            [False]
        )


def _to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all code points with `START_SENTINEL` before each text, the sentinel positions, and the text lengths."""
    lengths = np.fromiter(map(len, texts), np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    code_points = np.insert(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), starts, START_SENTINEL
    )
    return code_points, starts + np.arange(len(starts)), lengths


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Return whether the model is a BPE model.

    SentencePiece doesn't expose the model type, but only unigram models support n-best encoding.
    """
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False
