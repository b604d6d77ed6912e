"""Prune documents that cannot have a near-duplicate and group the rest into equivalence classes.

A document's overlap with the union of all others bounds its overlap with each of them, so documents
with too few shared tokens can be pruned. For the rest, only the shared tokens and set size matter.
Documents that agree on both match the same documents and form a class that is compared only once.
"""

import hashlib
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from txnlake.llm.arrays import lengths_to_offsets
from txnlake.llm.shingles import SharedTokens, count_shingles, decode_messages

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "key": pa.binary(),
        "copies": pa.int64(),
        "anchor": pa.int64(),
        "tokens": pa.binary(),
    }
)


def profile_sets(texts: DataFrame, shingle_size: int, threshold: Fraction) -> DataFrame:
    """Return each ``doc_id`` with its token set ``size`` and its number of ``shared`` tokens.

    Near-duplicate candidates also get their class ``key``. The first member of a class in each
    batch is its representative and stores the shared ``tokens`` (rarest first), the number of
    ``copies`` in the batch, and an ``anchor`` token on which similar sets tend to agree.
    """

    def profile(messages: pa.Table) -> pa.Table:
        return _profile_batch(decode_messages(messages), threshold)

    batches = count_shingles(texts, shingle_size).groupBy("batch")
    return batches.applyInArrow(profile, from_arrow_schema(_PROFILE_SCHEMA))


def prefix_length(size: int, shared_count: int, threshold: Fraction) -> int:
    """Return the prefix-filter length: two similar sets' rarest common token is in both prefixes."""
    return shared_count - ceil(threshold * size) + 1


def _profile_batch(batch: SharedTokens, threshold: Fraction) -> pa.Table:
    shared_counts = np.bincount(batch.place, minlength=len(batch.ids))
    is_candidate = (shared_counts > 0) & (
        threshold.denominator * shared_counts >= threshold.numerator * batch.sizes
    )
    doc_idx, token, level = (values[is_candidate[batch.place]] for values in batch[2:])
    order = np.lexsort((token, level, doc_idx))
    token = token[order]
    level = level[order]
    offsets = lengths_to_offsets(shared_counts * is_candidate)

    keys, anchors, token_sets = ([None] * len(shared_counts) for _ in range(3))
    copies = np.zeros(len(shared_counts), np.int64)
    representatives = {}
    for i in np.flatnonzero(is_candidate):
        tokens = token[offsets[i] : offsets[i + 1]]
        levels = level[offsets[i] : offsets[i + 1]]
        content = batch.sizes[i].tobytes() + tokens.tobytes()
        keys[i] = hashlib.blake2b(content, digest_size=16).digest()
        representative = representatives.setdefault(keys[i], i)
        copies[representative] += 1
        if representative == i:
            # Take the min-hash at the frequency level of the last prefix token, which avoids
            # anchoring on either an incidental edit or boilerplate.
            last_prefix_idx = (
                prefix_length(int(batch.sizes[i]), len(tokens), threshold) - 1
            )
            anchors[i] = tokens[levels.searchsorted(levels[last_prefix_idx])]
            token_sets[i] = tokens.tobytes()
    columns = [batch.ids, batch.sizes, shared_counts, keys, copies, anchors, token_sets]
    return pa.table(dict(zip(_PROFILE_SCHEMA.names, columns)), _PROFILE_SCHEMA)
