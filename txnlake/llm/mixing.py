"""Mix sources to target weights using balanced sampling of whole documents.

At a sampling rate of 2.4, every document in a source is included twice, and a third time with
probability 0.4. The cube method draws the sample so that both word and document counts match their
expected values, which independent draws achieve only roughly.

Each source is hash-partitioned into blocks of bounded size. The flight phase leaves a few documents
undecided in each block. These are merged across blocks for further flight phases, and the landing
phase resolves the last few in each source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm import cube
from txnlake.llm.columns import (
    WORD_PATTERN,
    pack_row,
    count_matches,
    indices,
    unpack_row,
)
from txnlake.operators.joins import lookup_join, union_all
from txnlake.operators.ranking import add_row_number
from txnlake.sources.scratch import materialize

_LANDING_UNITS = 12
# Relative deviation from a source's target word count allowed in order to balance its document count.
_WORD_TOLERANCE = 0.001


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample the fraction ``share`` of all words, with at most ``max_epochs`` per source.

    The result depends on ``seed`` and ``block_size`` (the number of documents a task holds at once),
    but not on input order or partitioning.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    block_size: int = 2048
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")
        if self.block_size < 2 * _LANDING_UNITS:
            raise ValueError(f"block_size must be at least {2 * _LANDING_UNITS}")


def cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    numbered_sources = add_row_number(
        sources, [], [F.asc_nulls_last("source")], "number"
    )
    weight_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_sources.select(
        "source", F.lit([*map(float, weight_cycle)])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per row of ``docs``, with the number of ``copies`` to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns. The word budget is allocated by weight. Any
    excess over a source's ``max_epochs`` cap is redistributed to the other sources by weight.

    The output columns are ``doc_id``, ``source``, ``size`` (word count; 0 for null text),
    ``source_size``, ``target`` (the source's word budget), ``copies`` and ``taken`` (copies * size).

    Null is treated as a regular source. Sources with no words or no positive weight are not
    sampled, and multiple weights for one source are summed. Rows with the same id, source and text
    form one sampling unit, and each gets the same number of copies.
    """
    units = _sample_units(docs, weights, config)
    return units.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        F.col("unit.id").alias("doc_id"),
        F.col("unit.source.name").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan_mix`` specifies."""
    sampled_units = (
        _sample_units(docs, weights, config)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    sampled_docs = pack_row(docs, unit=_sampling_unit_key(config)).join(
        sampled_units, "unit"
    )
    return unpack_row(
        sampled_docs.withColumn("copy", F.explode(indices(F.col("copies").cast("int"))))
    )


def _source_key(source: Column) -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(source.cast("string").alias("name"))


def _sampling_unit_key(config: MixConfig) -> Column:
    return F.struct(
        _source_key(F.col(config.source_col)).alias("source"),
        F.col(config.id_col).alias("id"),
        F.xxhash64(config.text_col).alias("text_hash"),
    )


def _sample_units(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``unit`` with its ``rows``, ``size``, source statistics and sampled ``copies``."""
    word_counts = docs.select(
        _sampling_unit_key(config).alias("unit"),
        count_matches(config.text_col, WORD_PATTERN).alias("size"),
    )
    units = materialize(
        word_counts.groupBy("unit", "size").agg(F.count("*").alias("rows")), "sizes"
    )
    units = units.withColumn("source", F.col("unit.source"))
    source_targets = _compute_source_targets(units, weights, config)

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    pending = lookup_join(units, source_targets, ["source"], "inner").withColumns(
        {
            "certain": F.floor(sampling_rate),
            "chance": sampling_rate - F.floor(sampling_rate),
            "lot": F.xxhash64("unit", F.lit(config.seed)),
        }
    )
    is_decided = F.col("chance").isin(0.0, 1.0)
    max_source_units = source_targets.agg(F.max("source_units")).first()[0] or 0
    decided_dfs, block_span = [], config.block_size
    while block_span < max_source_units:
        flight_result = materialize(
            _run_block_flight_phase(pending, block_span), "flight"
        )
        decided_dfs.append(flight_result.filter(is_decided))
        pending = flight_result.filter(~is_decided)
        block_span = block_span * (config.block_size // _LANDING_UNITS)
    decided_units = union_all(
        [*decided_dfs, _run_block_flight_phase(pending, block_span)]
    )
    return decided_units.withColumn(
        "copies", F.col("certain") + F.col("chance").cast("bigint")
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until sources below their cap absorb the remaining budget.
    """
    weights_by_source = weights.filter("weight > 0").groupBy(
        _source_key(F.col("source")).alias("source")
    )
    sources = materialize(
        units.groupBy("source")
        .agg(
            F.sum(F.col("size") * F.col("rows")).alias("source_size"),
            F.count("*").alias("source_units"),
        )
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "source",
            "left",
        )
        .fillna(0.0, ["weight"]),
        "sources",
    )
    max_words = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = max_words <= weight * level
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(max_words, weight * level)
            ).drop("weight")
        level = next_level


def _run_block_flight_phase(units: DataFrame, block_span: int) -> DataFrame:
    """Run the flight phase on blocks that each represent about ``block_span`` original units.

    Also runs the landing phase for sources that have only one block.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        # Process large units first so that those left for the landing phase tend to be small.
        block = block.sort_by([("size", "descending"), ("lot", "ascending")])
        row_counts = block["rows"].to_numpy()
        word_counts = block["size"].to_numpy() * row_counts
        rng = np.random.default_rng([block["lot"][0].as_py() % (1 << 64), block_span])
        probabilities = block["chance"].to_numpy()
        if block["source_units"][0].as_py() > block_span:
            probabilities = cube.run_flight_phase(
                probabilities, word_counts, row_counts, _LANDING_UNITS, rng
            )
        else:
            tolerance = max(_WORD_TOLERANCE * block["target"][0].as_py(), 1)
            probabilities = cube.draw_balanced_sample(
                probabilities, word_counts, row_counts, _LANDING_UNITS, tolerance, rng
            )
        return block.drop_columns(["block", "chance"]).append_column(
            "chance", pa.array(probabilities)
        )

    block_id = F.pmod("lot", F.ceil(F.col("source_units") / block_span))
    blocks = units.withColumn("block", block_id).groupBy("source", "block")
    return blocks.applyInArrow(sample_block, units.schema)
