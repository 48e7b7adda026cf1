"""Interleave sources so that every prefix of the stream matches their target weights.

Each source's documents are shuffled and split into blocks, and the stream has one block per slot.
A source's weight gives each of its blocks a release time and a deadline, and scheduling the
earliest deadline first meets them all (Pfair scheduling). As a result, no source is ever a full
block ahead of or behind its target, regardless of the stream length.

With weights expressed as integer shares of a period, the schedule repeats every period. `pfair`
computes one period on the cluster, and each block is assigned its slot by a join. Only one count
per source is collected and broadcast.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, struct, xxhash64

from tapewright.llm.frames import join_on_doc_id, store
from tapewright.llm.pfair import build_schedule
from tapewright.operators.running_totals import with_exclusive_running_total
from tapewright.runtime import metadata_table, task_count

SHORT_PERIOD = 1 << 16
MAX_SOURCES = 1 << 18

_BLOCKS_PER_SALT = 256

Source = str | None
Weights = Mapping[Source, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Mapping[Source, int]], Weights] | None = None,
    budget: float = 1.0,
    block_size: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in the stream and flag whether it is included in the mixture.

    Returns `doc_id`, `source`, its `weight`, the `block` within the source, the `offset` in the
    block, the block's `release`, `deadline` and `slot`, and `kept`. The stream is the kept rows
    ordered by slot and offset.

    `weights` is a mapping, or a function of the block count per source. The mixture ends when the
    first source would be exhausted, so input that already matches its targets is kept in full.
    Sources with a missing or zero weight have no slot and are not kept; weights of absent sources
    are ignored. Without `weights`, the mixture takes all blocks, or the fraction `budget` of them
    according to `compute_unimax_weights`. No document is used twice. A weight is rounded only if it
    is finer than one block in the corpus.

    A block holds `block_size` documents, or `block_size` units of `size`, such as a token count. A
    document belongs to the block in which it starts, and a null size counts as 0. A null source is
    treated like any other. Texts are not read, and each duplicate row is assigned a position.
    """
    size = lit(1) if size is None else size
    blocks = store(_assign_blocks(docs, block_size, size, seed), "blocks")
    supply = _count_blocks_by_source(blocks)
    weights = weights(supply) if callable(weights) else weights
    target_weights = (
        compute_unimax_weights(supply, budget) if weights is None else weights
    )
    max_period = max(SHORT_PERIOD, sum(supply.values()))
    shares = to_integer_shares(
        {source: target_weights.get(source, 0) for source in supply}, max_period
    )
    period = sum(shares.values())
    quotas = _build_quotas(docs.sparkSession, shares, supply)
    schedule = (
        store(build_schedule(docs.sparkSession, list(shares.values())), "timetable")
        .join(broadcast(quotas.select("owner", "n_salts")), "owner")
        .selectExpr("* EXCEPT (n_salts)", "explode(sequence(0L, n_salts - 1)) AS salt")
    )

    if weights is None:
        end_slot = sum(target_weights.values())
    else:
        first_missing_blocks = _schedule_blocks(
            quotas.withColumnRenamed("supply", "block"), schedule, period
        )
        [end_slot] = first_missing_blocks.selectExpr("coalesce(min(slot), 0)").first()

    with_quotas = blocks.join(broadcast(quotas), expr("source <=> holder"), "left")
    scheduled = _schedule_blocks(
        with_quotas.filter("owner IS NOT NULL"), schedule, period
    )
    return scheduled.unionByName(
        with_quotas.filter("owner IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "source",
        f"coalesce(try_divide(share, {period}), 0) AS weight",
        "block",
        "offset",
        "release",
        "deadline",
        "slot",
        f"coalesce(slot < {end_slot}, false) AS kept",
    )


def sort_in_stream_order(
    docs: DataFrame, positions: DataFrame, slot_as: str | None = None
) -> DataFrame:
    """Return the rows kept by `mix_sources` in stream order, preserving all columns.

    Duplicate rows are all sorted at their earliest position. Row order is lost on a write or
    shuffle, so `slot_as` names a column to add or replace with each row's slot for downstream use.
    """
    first_positions = (
        positions.filter("kept")
        .groupBy("doc_id")
        .agg(expr("min(struct(slot, offset)) AS at"))
    )
    rows = (docs.drop(slot_as) if slot_as else docs).select(
        "doc_id", struct("*").alias("row")
    )
    extra_cols = [col("at.slot").alias(slot_as)] if slot_as else []
    return (
        join_on_doc_id(rows, store(first_positions, "stream"))
        .orderBy("at", "doc_id")
        .select("row.*", *extra_cols)
    )


def proportional_weights(supply: Mapping[Source, int]) -> dict[Source, int]:
    """Weight sources by block count, so all are exhausted together with no blocks left over."""
    return dict(supply)


def compute_unimax_weights(
    supply: Mapping[Source, int], budget: float
) -> dict[Source, int]:
    """Return the block count per source for a mixture that uses a fraction `budget` of all blocks.

    Small sources are used in full, and large ones are capped equally. See Chung et al., "UniMax:
    Fairer and More Effective Language Sampling for Large-Scale Multilingual Pretraining" (2023).
    """
    remaining, cap = budget * sum(supply.values()), 0
    for i, size in enumerate(sorted(supply.values())):
        cap = math.ceil(remaining / (len(supply) - i))
        if size >= cap:
            break
        remaining -= size
    return {source: min(size, cap) for source, size in supply.items()}


def to_integer_shares(
    weights: Mapping[Source, float], max_period: int = SHORT_PERIOD
) -> dict[Source, int]:
    """Scale positive weights to integers, rounding only if the exact sum exceeds `max_period`."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    exact = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    total = sum(exact.values())
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact.values())),
        max_period,
    )
    return {
        source: max(1, round(weight / total * period))
        for source, weight in exact.items()
    }


def _build_quotas(
    spark: SparkSession, shares: Mapping[Source, int], supply: Mapping[Source, int]
) -> DataFrame:
    """Build one row per weighted source. Sources with many blocks per `turn` get multiple salts."""
    rows = [
        (source, source_id, shares[source], supply[source])
        for source_id, source in enumerate(shares)
    ]
    quotas = metadata_table(
        spark, rows, "holder string, owner long, share long, supply long"
    )
    n_salts = f"least(ceil(supply / share / {_BLOCKS_PER_SALT}), {task_count(spark)})"
    return quotas.withColumn("n_salts", expr(n_salts))


def _schedule_blocks(blocks: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    """Add `release`, `deadline` and `slot` to blocks that carry their source's quota columns."""
    join_keys = {
        "turn": expr("block % share"),
        "salt": expr("block DIV share % n_salts"),
    }
    scheduled = blocks.withColumns(join_keys).join(
        schedule.hint("merge"), ["owner", *join_keys]
    )
    period_start = expr(f"block DIV share * {period}")
    return scheduled.withColumns(
        {name: period_start + col(name) for name in ("release", "deadline", "slot")}
    )


def _assign_blocks(
    docs: DataFrame, block_size: int, size: Column, seed: int
) -> DataFrame:
    doc_sizes = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    doc_sizes = doc_sizes.withColumn("lot", xxhash64("doc_id", lit(seed)))
    doc_offsets = with_exclusive_running_total(
        doc_sizes, "start", col("size"), ["lot", "doc_id"], within=["source"]
    )
    return doc_offsets.selectExpr(
        "doc_id",
        "source",
        f"start DIV {block_size} AS block",
        f"start % {block_size} AS offset",
    )


def _count_blocks_by_source(blocks: DataFrame) -> dict[Source, int]:
    counts = blocks.groupBy("source").agg(F.max("block") + 1).orderBy("source")
    supply = dict(counts.take(MAX_SOURCES + 1))
    if len(supply) > MAX_SOURCES:
        raise ValueError(
            f"A mixture has at most {MAX_SOURCES} sources; put small ones together"
        )
    return supply
