"""Jaccard similarity between groups of token sets, each stored as a union and a bit matrix."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from txnlake.llm.arrays import distinct, search_sorted

# A member represents ``copies`` documents with the same ``size`` and the same ``shared`` tokens.
MEMBER_DTYPE = np.dtype(
    [
        ("key", "V16"),
        ("doc_id", "<i8"),
        ("copies", "<i8"),
        ("size", "<i8"),
        ("shared", "<i8"),
    ]
)

_COLUMN_BLOCK_SIZE = 4096


class TokenGroup(NamedTuple):
    """Bit-packed token sets. Row ``t`` of ``matrix`` flags the members containing ``union[t]``."""

    members: np.ndarray
    union: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, token_sets: Sequence[np.ndarray]) -> "TokenGroup":
        """Build a group from members and their token sets."""
        union = distinct(np.concatenate(token_sets))
        matrix = np.zeros((len(union), -(-len(members) // 8)), np.uint8)
        for member_idx, tokens in enumerate(token_sets):
            matrix[union.searchsorted(tokens), member_idx // 8] |= (
                0x80 >> member_idx % 8
            )
        return cls(members, union, matrix)

    def to_fields(self) -> dict[str, bytes]:
        """Serialize the group to a struct of binary fields."""
        return {name: values.tobytes() for name, values in self._asdict().items()}

    @classmethod
    def from_fields(cls, fields: dict[str, bytes]) -> "TokenGroup":
        """Deserialize a group from the output of ``to_fields``."""
        union = np.frombuffer(fields["union"], np.int64)
        matrix = np.frombuffer(fields["matrix"], np.uint8).reshape(len(union), -1)
        return cls(np.frombuffer(fields["members"], MEMBER_DTYPE), union, matrix)

    def holders(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the 0/1 token-by-member incidence matrix for the given indices into ``union``."""
        return np.unpackbits(
            self.matrix[token_indices], axis=1, count=len(self.members)
        )


def find_similar_pairs(
    queries: TokenGroup, group: TokenGroup, threshold: Fraction
) -> np.ndarray:
    """Return a ``queries``-by-``group`` mask of the member pairs that meet the Jaccard threshold.

    A query's overlap with the union is an upper bound on its overlap with any member. Exact
    overlaps are computed only for queries that could meet the threshold given that bound and the
    group's smallest member.
    """
    is_common, positions = search_sorted(group.union, queries.union)
    query_idx = np.flatnonzero(is_common)
    group_idx = positions[is_common]
    blocks = [
        slice(i, i + _COLUMN_BLOCK_SIZE)
        for i in range(0, len(query_idx), _COLUMN_BLOCK_SIZE)
    ]
    query_sizes = queries.members["size"]
    member_sizes = group.members["size"]

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            size_sum - overlap
        )

    max_overlap = sum(
        queries.holders(query_idx[block]).sum(axis=0, dtype=np.int64)
        for block in blocks
    )
    is_candidate = meets_threshold(
        max_overlap, query_sizes + np.maximum(max_overlap, member_sizes.min())
    )

    is_similar = np.zeros((len(query_sizes), len(member_sizes)), bool)
    if is_candidate.any():
        overlap = np.zeros((is_candidate.sum(), len(member_sizes)), np.int64)
        for block in blocks:
            query_bits = queries.holders(query_idx[block])[:, is_candidate].astype(
                np.float32
            )
            overlap += (
                query_bits.T @ group.holders(group_idx[block]).astype(np.float32)
            ).astype(np.int64)
        is_similar[is_candidate] = meets_threshold(
            overlap, query_sizes[is_candidate, None] + member_sizes
        )
    return is_similar


def min_connected_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of ``adjacency`` with the minimum id in its connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_ids = np.minimum(
            column_ids, np.where(adjacency, row_ids[:, None], sentinel).min(axis=0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, column_ids, sentinel).min(axis=1)
        )
        if (new_row_ids == row_ids).all():
            return row_ids, column_ids
        row_ids = new_row_ids
