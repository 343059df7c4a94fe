"""Vectorized byte-pair merging of many symbol sequences, concatenated in flat numpy arrays."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from stallbook.llm.arrays import flag_run_starts, lengths_to_offsets, ranges, find_runs

NO_MERGE = np.iinfo(np.int32).max


class MergeRules:
    """BPE rules (left, right, result, rank) for merging two adjacent symbols, applied lowest rank first."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]):
        left_ids, right_ids, result_ids, ranks = (
            np.array(rules, np.int64).reshape(-1, 4).T
        )
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        # Looking up a pair without a rule returns -1, which indexes these trailing sentinels.
        self._results = np.append(result_ids, -1)
        self._ranks = np.append(ranks, NO_MERGE).astype(np.int32)

        # Normally no merge creates a pair with a lower rank. If one can, apply only one merge per sequence per round.
        creation_ranks = np.full(
            np.max([left_ids, right_ids, result_ids], initial=0) + 1, -1
        )
        np.maximum.at(creation_ranks, result_ids, ranks)
        self._all_at_once = (
            pd.Index(ranks).is_unique
            and (
                ranks > np.maximum(creation_ranks[left_ids], creation_ranks[right_ids])
            ).all()
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbols and the new length of each sequence. All `lengths` must be positive.

        Each round merges the lowest-ranked pair of every sequence. Sequences with no mergeable pair are removed from
        the working arrays.
        """
        output_starts = lengths_to_offsets(lengths)[:-1]
        output_symbols = np.empty_like(symbols)
        output_lengths = np.empty_like(lengths)
        symbols = symbols.astype(np.int64)
        sequence_ids = np.arange(len(lengths))
        rule_indices = self._rules_at(symbols, np.arange(len(symbols)))
        while len(sequence_ids):
            offsets = lengths_to_offsets(lengths)
            rule_indices[offsets[1:] - 1] = -1
            ranks = self._ranks[rule_indices]
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])

            is_done = min_ranks == NO_MERGE
            drop_mask = is_done.repeat(lengths)
            output_symbols[
                ranges(output_starts[sequence_ids[is_done]], lengths[is_done])
            ] = symbols[drop_mask]
            output_lengths[sequence_ids[is_done]] = lengths[is_done]

            merge_positions = self._without_overlaps(
                np.flatnonzero((ranks == min_ranks.repeat(lengths)) & ~drop_mask),
                offsets,
            )
            symbols[merge_positions] = self._results[rule_indices[merge_positions]]
            drop_mask[merge_positions + 1] = True
            retained_positions = np.flatnonzero(~drop_mask)
            symbols = symbols[retained_positions]
            rule_indices = rule_indices[retained_positions]
            sequence_ids = sequence_ids[~is_done]
            lengths = (lengths - np.diff(merge_positions.searchsorted(offsets)))[
                ~is_done
            ]

            new_positions = retained_positions.searchsorted(merge_positions)
            stale_positions = np.concatenate([new_positions, new_positions - 1])
            rule_indices[stale_positions] = self._rules_at(symbols, stale_positions)
        return output_symbols[ranges(output_starts, output_lengths)], output_lengths

    def _rules_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )

    def _without_overlaps(
        self, positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Select non-overlapping merge positions, preferring the left pair when two overlap, as in 'aaa'."""
        if not self._all_at_once:
            return positions[flag_run_starts(offsets.searchsorted(positions, "right"))]
        run_starts, run_lengths = find_runs(
            flag_run_starts(positions - np.arange(len(positions)))
        )
        return positions[
            (positions - positions[run_starts].repeat(run_lengths)) & 1 == 0
        ]
