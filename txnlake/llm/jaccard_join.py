"""Exact similarity self-join of documents using the Jaccard similarity of their word shingles.

Based on the token-group matrix of Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity
Search" (2021): a set's overlap with a group's union is an upper bound on its overlap with any member.

1. Reduce documents to classes of shingle sets that may have a match (``set_classes``).
2. Partition classes that share an anchor token, and so are similar, into groups of bounded size.
   Store each group with the union of its tokens (``group_matrix``).
3. Query each group with its own members and those of groups that share a rare token with it.
4. Prune candidate groups by the query's overlap with their token union (``token_groups``).

A large cluster of near-duplicates spans many groups, which would all be compared pairwise. Unless
link counts are requested, a linear-cost first pass therefore connects most of each cluster. The
resulting components are regrouped and skip further internal comparisons. Texts just below the
threshold still have to query the cluster's groups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.arrays import use_small_batches
from txnlake.llm.columns import pack_row, text_or_empty, unpack_row
from txnlake.llm.group_matrix import GroupMatrix, find_oversized_families
from txnlake.llm.set_classes import profile_sets
from txnlake.operators.graph import connected_components
from txnlake.operators.joins import lookup_join
from txnlake.sources.scratch import materialize, working_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``group_members`` and ``group_tokens`` limit the expected group size, and therefore memory use
    per task. They do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    group_members: int = 128
    group_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "needs a width of 1 or more, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_linked`` for each document.

    ASCII letters are lowercased. A text shorter than the shingle width forms a single shingle. Null
    texts and texts without words are never linked. ``component_id`` is the minimum id in the
    connected component. ``count_links`` adds ``n_links``, the number of directly linked documents,
    including exact duplicates. Its cost is quadratic in the number of distinct texts in a
    near-duplicate cluster.

    Rows with a null id are dropped. Rows with the same id are compared and returned individually;
    if they have links, the shared id merges their components.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    ).filter("doc_id IS NOT NULL")
    with use_small_batches(docs.sparkSession), working_tables(
        docs.sparkSession, "jaccard"
    ) as store:
        profiles = store(profile_sets(texts, config.width, config.ratio))
        classes = profiles.filter("anchor IS NOT NULL").withColumns(
            {"family": F.col("anchor"), "connected": F.lit(False)}
        )
        search = _SimilaritySearch(config, store)
        links = (
            search.matrix(classes).all_links()
            if count_links
            else search.connect(classes)
        )
        labelled_docs = lookup_join(
            profiles.select("doc_id", "size", "key"),
            store(_label_components(links)),
            ["key"],
        )
        result = labelled_docs.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
            F.isnotnull("component").alias("is_linked"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return materialize(result if count_links else result.drop("n_links"), "classes")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each connected component.

    Rows with a null id or no words are kept. If linked rows share the retained id, one is kept.
    """
    linked_docs = jaccard_classes(docs, config, id_col, text_col).filter("is_linked")
    is_canonical = F.max(F.col("component_id") == F.col("doc_id"))
    duplicates = linked_docs.groupBy("doc_id").agg(
        is_canonical.alias("stays"), F.count("*").alias("rows")
    )
    duplicates = materialize(duplicates.filter("NOT stays OR rows > 1"), "duplicates")

    packed_rows = pack_row(docs, doc_id=F.col(id_col).cast("bigint"))
    deduplicated = packed_rows.join(duplicates, "doc_id", "left_anti").select("row")
    if not (repeated_ids := duplicates.filter("stays")).isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        canonical_rows = (
            packed_rows.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(min_hash_row)
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row"))
    return unpack_row(deduplicated)


@dataclass(frozen=True)
class _SimilaritySearch:
    similarity: SimilarityConfig
    store: Callable[[DataFrame], DataFrame]

    @property
    def group_size(self) -> tuple[int, int]:
        return self.similarity.group_members, self.similarity.group_tokens

    def matrix(self, classes: DataFrame) -> GroupMatrix:
        return GroupMatrix(classes, self.similarity.ratio, *self.group_size, self.store)

    def connect(self, classes: DataFrame) -> DataFrame:
        """Return enough links to produce the same connected components as the full link set."""
        oversized_families = self.store(
            find_oversized_families(classes, *self.group_size).select("family")
        )
        if oversized_families.isEmpty():
            return self.matrix(classes).all_links()
        initial_links = self.matrix(
            lookup_join(classes, oversized_families, ["family"], "inner")
        ).likely_links()

        component_labels = self.store(
            _label_components(initial_links).select("key", "component")
        )
        component_sizes = component_labels.groupBy("component").count()
        # Leave small components in their original families to avoid creating too many families.
        large_components = component_sizes.filter(
            F.col("count") > self.similarity.group_members
        )
        reassignments = self.store(
            component_labels.join(large_components, "component", "left_semi")
        )
        regrouped = classes.join(reassignments, "key", "left").withColumns(
            {
                "family": F.coalesce("component", "family"),
                "connected": F.isnotnull("component"),
            }
        )
        return initial_links.unionByName(self.matrix(regrouped).all_links())


def _label_components(links: DataFrame) -> DataFrame:
    """Return ``key``, ``n_links`` and ``component`` for each linked class."""
    return (
        links.groupBy("key", "member")
        .agg(F.sum("n").alias("n_links"))
        .join(
            connected_components(links.select("member", "hub").distinct()),
            "member",
            "left",
        )
        .select("key", "n_links", F.coalesce("component", "member").alias("component"))
    )
