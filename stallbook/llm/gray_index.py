"""A tree index for Hamming-distance search over 64-bit fingerprints in Gray code order.

See Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node stores the bits common to all fingerprints
in its subtree, excluding those already stored by an ancestor. A search accumulates the Hamming distance as it descends,
so it compares each bit only once and prunes a subtree as soon as the distance exceeds the threshold.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned


def with_gray_rank(df: DataFrame, fingerprint_col: str) -> DataFrame:
    """Add `gray_rank`, the fingerprint's index in the reflected Gray code, offset to sort as a signed long."""
    rank = col("gray_rank")
    df = df.withColumn("gray_rank", col(fingerprint_col))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return df.withColumn("gray_rank", rank.bitwiseXOR(-(2**63)))


class GrayForest:
    """One binary tree per row of `pages`. Each row must have a power-of-two length and be in Gray code order."""

    def __init__(self, pages: np.ndarray):
        patterns = pages.ravel()
        masks = np.full_like(patterns, 2**64 - 1)
        self._levels = []
        while len(patterns) > len(pages):
            shared_bits = masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2])
            self._levels.insert(0, (masks & ~shared_bits.repeat(2), patterns))
            masks = shared_bits
            patterns = patterns[::2] & shared_bits
        self._levels.insert(0, (masks, patterns))

    def search(
        self, queries: np.ndarray, page_indices: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one page per query and return the query and fingerprint of each match within `max_distance`."""
        nodes = page_indices
        distances = np.zeros(len(queries), np.uint8)
        for depth, (masks, patterns) in enumerate(self._levels):
            if depth:
                queries = queries.repeat(2)
                distances = distances.repeat(2)
                nodes = (2 * nodes).repeat(2)
                nodes[1::2] += 1
            distances += np.bitwise_count((queries ^ patterns[nodes]) & masks[nodes])
            candidates = np.flatnonzero(distances <= max_distance)
            queries = queries[candidates]
            distances = distances[candidates]
            nodes = nodes[candidates]
        return queries, patterns[nodes]
