"""Resampling of corpus sources to target weights, using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 contributes each document once, and a second time with
probability 0.4. Independent draws would miss the target by a random amount. The pivotal method
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method",
Biometrika 1998) instead randomly moves mass (expected words) between two undecided documents until
one of them is decided. This preserves each document's expectation as well as their sum.

The pairwise steps run as a tree reduction. Each node reduces about 64 undecided documents of a
source to one, so tasks stay small even for the largest source. Each source ends up within half a
document of its target.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.llm.documents import (
    DOC_KEY,
    key_columns,
    dedup_by_key,
    text_or_empty,
    transform_preserving_columns,
    split_words,
)
from appvitals.llm.storage import materialize_table
from appvitals.operators.joins import broadcast_if_small, null_safe_join

_FAN_IN = 64

# Duplicate rows are enumerated in blocks of this size, small enough for one task to explode.
_REPEATS_PER_BLOCK = 1 << 16


def measure_doc_sizes(docs: DataFrame) -> DataFrame:
    """Return the `size` in words and count of `rows` per distinct `doc_id`, text and `source`.

    This is the only scan of the texts needed to plan a mix.
    """
    word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
    sizes = docs.select("doc_id", *key_columns(), "source", word_count)
    return materialize_table(
        sizes.groupBy(*sizes.columns).agg(F.count("*").alias("rows"))
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in source order, nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = sizes.select("source").distinct().repartitionByRange(order)
    sources = materialize_table(sources.withColumn("part", F.spark_partition_id()))
    partition_counts = dict(sources.groupBy("part").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_counts, default=0)):
        offsets.append(offsets[-1] + partition_counts.get(partition_id, 0))
    local_rank = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    rank = F.lit(offsets)[F.col("part")] + local_rank
    return sources.select(
        "source", F.lit(list(pattern))[rank % len(pattern)].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to sample, with one row per measured row.

    A total of `budget` times the corpus word count is allocated to the sources by `weight`. Each
    source is capped at `max_copies` times its own word count, and the excess is redistributed. The
    result also has `doc_id`, `source`, `size`, `source_size` and the source's `target`. It is
    deterministic for the given rows and `seed`, regardless of row order or partitioning.

    A null source is treated like any other. A source without a weight contributes nothing, and one
    with several uses the largest. Documents without words are never sampled. Duplicate rows and
    rows without an id count as separate documents. Other columns are ignored, and empty input gives
    empty output.
    """
    targets = _allocate_budget(sizes, weights, budget, max_copies)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    base_copies = F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).cast("int")
    units = null_safe_join(
        _expand_row_counts(sizes), broadcast_if_small(targets), ["source"]
    )
    unit_columns = [
        "doc",
        "version",
        "repeat",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
    ]
    undecided = units.select(
        F.struct(*unit_columns, base_copies.alias("copies")).alias("unit"),
        ((rate - F.floor(rate)) * F.col("size")).alias("mass"),
    )
    decided = []
    num_nodes = targets.agg(F.max("source_rows")).first()[0] or 1
    while num_nodes > 1:
        num_nodes = -(-num_nodes // _FAN_IN)
        reduced = materialize_table(
            _reduce_level(
                undecided, num_nodes, F.struct(F.lit(seed), F.lit(len(decided)))
            )
        )
        decided.append(reduced.where(~F.col("open")).drop("open"))
        undecided = reduced.where("open").drop("open")
    # A decided document has full or zero mass; each source's last one rounds to the nearer of those.
    extra_copy = (F.col("mass") > F.col("size") / 2).cast("int")
    plan = reduce(DataFrame.union, decided, undecided).select("unit.*", "mass")
    return plan.withColumn("copies", F.col("copies") + extra_copy).drop(
        "mass", "repeat"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating rows of `docs` according to `plan`, keeping the schema.

    Rows with the same id, text and source are indistinguishable, so all of their copies are made
    from a single one of them.
    """
    copy_counts = plan.where(F.col("copies") > 0).groupBy(
        *DOC_KEY, F.struct("source").alias("origin")
    )
    copy_counts = copy_counts.agg(F.sum("copies").alias("rows"))

    def replicate_rows(df: DataFrame) -> DataFrame:
        deduped = dedup_by_key(df, F.struct("source").alias("origin"))
        return _explode_repeats(
            _explode_blocks(deduped.join(copy_counts, [*DOC_KEY, "origin"]))
        )

    return transform_preserving_columns(docs, replicate_rows)


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget to sources by weighted water-filling, up to each source's cap."""
    totals = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.sum("rows").alias("source_rows"),
    )
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = materialize_table(null_safe_join(totals, weights, ["source"], "left"))
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size").cast("double") * max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _expand_row_counts(sizes: DataFrame) -> DataFrame:
    return _explode_repeats(_explode_blocks(sizes).repartition(*DOC_KEY, "block")).drop(
        "block", "rows"
    )


def _explode_blocks(row_counts: DataFrame) -> DataFrame:
    starts = F.sequence(F.lit(0), F.col("rows") - 1, F.lit(_REPEATS_PER_BLOCK))
    return row_counts.withColumn("block", F.explode(starts))


def _explode_repeats(blocks: DataFrame) -> DataFrame:
    end = F.least("rows", F.col("block") + _REPEATS_PER_BLOCK)
    return blocks.withColumn("repeat", F.explode(F.sequence("block", end - 1)))


def _reduce_level(undecided: DataFrame, num_nodes: int, salt: Column) -> DataFrame:
    """Reduce one tree level, returning each `unit`, its new `mass` and whether it is still `open`."""
    unit_hash = F.xxhash64(salt, "unit.doc", "unit.version", "unit.repeat")
    uniform_draw = F.shiftrightunsigned(F.xxhash64(unit_hash), 11) / float(1 << 53)
    entry = F.struct(
        unit_hash.alias("lot"), "unit", "mass", uniform_draw.alias("chance")
    )
    grouped = undecided.groupBy("unit.source", F.pmod(unit_hash, F.lit(num_nodes))).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    entries = F.col("entries")
    initial_state = _pivotal_state(
        F.lit(0), entries[0]["mass"], F.array().cast("array<int>")
    )
    remaining_indices = F.slice(
        F.sequence(F.lit(0), F.size(entries) - 1), 2, F.size(entries)
    )
    final_state = F.col("end")

    def resolve_entry(item: Column, idx: Column) -> Column:
        is_undecided = idx == final_state["holder"]
        is_selected = F.array_contains(final_state["winners"], idx)
        mass = (
            F.when(is_undecided, final_state["mass"])
            .when(is_selected, item["unit"]["size"])
            .otherwise(0)
        )
        return F.struct(
            item["unit"].alias("unit"), mass.alias("mass"), is_undecided.alias("open")
        )

    reduced = grouped.withColumn(
        "end", F.aggregate(remaining_indices, initial_state, _pivotal_step)
    )
    return reduced.select(F.inline(F.transform(entries, resolve_entry)))


def _pivotal_step(standing: Column, challenger: Column) -> Column:
    """Allocate two documents' combined mass to one of them at random, preserving expectations.

    If the mass covers that document's size, it is selected and the other keeps the remainder.
    Otherwise it keeps all of the mass and the other is rejected.
    """
    entries = F.col("entries")
    holder = standing["holder"]
    holder_size, challenger_size = (
        entries[idx]["unit"]["size"] for idx in (holder, challenger)
    )
    total_mass = standing["mass"] + entries[challenger]["mass"]
    max_mass = F.least(holder_size, total_mass)
    min_mass = total_mass - F.least(challenger_size, total_mass)
    holder_first = (
        entries[challenger]["chance"] * (max_mass - min_mass)
        < standing["mass"] - min_mass
    )

    def allocate_mass(first: Column, size: Column, second: Column) -> Column:
        selected = _pivotal_state(
            second, total_mass - size, F.concat(standing["winners"], F.array(first))
        )
        return F.when(total_mass >= size, selected).otherwise(
            _pivotal_state(first, total_mass, standing["winners"])
        )

    return F.when(
        holder_first, allocate_mass(holder, holder_size, challenger)
    ).otherwise(allocate_mass(challenger, challenger_size, holder))


def _pivotal_state(
    undecided_idx: Column, mass: Column, selected_indices: Column
) -> Column:
    return F.struct(
        undecided_idx.alias("holder"),
        mass.alias("mass"),
        selected_indices.alias("winners"),
    )
