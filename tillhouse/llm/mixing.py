"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
always taken. The fractional parts are rounded by pivotal sampling: mass is transferred between two undecided documents,
randomly and without bias, until one of them is rounded to a full copy or to zero. The other carries over to the next
step. Sampling runs in small groups whose undecided documents are merged at the next level of a tree, so a source of
any size is distributed over many tasks and still deviates from its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import pack_columns, uniform, unpack_columns
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import flag_matches, lookup_join
from tillhouse.operators.ranking import number_rows
from tillhouse.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 512


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = col("source.name")
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(name.eqNullSafe(lit(source)), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    ranked = number_rows(sources, [name.asc_nulls_last()], "rank")
    return ranked.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_idx)
    ).drop("rank")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight. Each iteration caps more sources and redistributes the excess to the others."""
    limit = col("source_size") * float(max_copies)
    weight = col("weight")
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * scale > limit
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share - F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(limit, weight * scale))
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def _pivotal_sampling_step(
    state: Column, candidate: Column, random_draw: Column
) -> Column:
    """Round either ``candidate`` or the undecided ``state.pivot`` by transferring ``mass`` between them.

    A ``mass`` equal to ``size`` represents one full copy.
    """
    pivot = state["pivot"]
    mass = pivot["mass"] + candidate["mass"]
    max_mass = least(pivot["size"], mass)
    min_mass = greatest(mass - candidate["size"], lit(0.0))

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            donor.withField("mass", mass - recipient["size"]).alias("pivot"),
            array_append(state["winners"], recipient["ticket"]).alias("winners"),
        )
        donor_rejected = struct(
            recipient.withField("mass", mass).alias("pivot"),
            state["winners"].alias("winners"),
        )
        return when(mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    pivot_gains = random_draw * (max_mass - min_mass) < pivot["mass"] - min_mass
    return when(pivot_gains, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _sample_tree_level(
    candidates: DataFrame, level: int, seed: int, fan_in: int
) -> DataFrame:
    """Hash each source's candidates into groups of about ``fan_in`` and run pivotal sampling within each group.

    Each group outputs its selected tickets in ``winners`` and one undecided candidate.
    """
    num_groups = ceil(col("entrants") / fan_in)
    ticket_hash = xxhash64(lit(seed), lit(level), "ticket")
    grouped = candidates.groupBy(
        "source",
        num_groups.alias("entrants"),
        pmod(ticket_hash, num_groups).alias("group"),
    ).agg(sort_array(collect_list(struct("ticket", "size", "mass"))).alias("queue"))
    final_state = aggregate(
        F.slice("queue", 2, F.size("queue")),
        struct(
            col("queue")[0].alias("pivot"), array().cast("array<long>").alias("winners")
        ),
        lambda state, candidate: _pivotal_sampling_step(
            state,
            candidate,
            uniform(seed, lit("duel"), lit(level), candidate["ticket"]),
        ),
    )
    return grouped.withColumn("played", final_state).select(
        "source", "entrants", "played.pivot.*", "played.winners"
    )


def _sample_extra_copies(
    candidates: DataFrame, max_candidates: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the ``source`` and ``ticket`` of the candidates selected for an extra copy.

    The last undecided candidate of each source is resolved by a Bernoulli trial.
    """
    selected_dfs = []
    while not selected_dfs or fan_in ** len(selected_dfs) < max_candidates:
        candidates = materialize(
            _sample_tree_level(candidates, len(selected_dfs), seed, fan_in)
        )
        selected_dfs.append(
            candidates.select("source", explode("winners").alias("ticket"))
        )
    selected_at_root = candidates.filter(
        uniform(seed, lit("root"), "ticket") * col("size") < col("mass")
    )
    return union_all([*selected_dfs, selected_at_root.select("source", "ticket")])


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mixture, along with its source's ``source_size`` and ``target``.

    ``weights`` maps sources to weights, and missing sources get 0. A sequence is instead assigned round-robin to the
    sorted sources. The overall budget is ``share`` times the total ``size``. Each target is capped at ``max_copies``
    times its source's size, and the excess is redistributed by weight to the other sources, up to their own caps.

    Null is treated as a regular source and sorts last. A null or negative size counts as 0, and zero-size documents
    get no copies. Rows of a source with duplicate or null keys are rounded as one document. Empty input produces empty
    output, and input columns with the added names are replaced. Results don't depend on the input's partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_copies < 1
        or fan_in < 2
    ):
        raise ValueError(
            "need weights and a share of at least 0, max_copies of at least 1 and fan_in of at least 2"
        )
    packed = pack_columns(
        docs,
        source=struct(col(source).alias("name")),
        ticket=xxhash64(lit(seed), source, key),
        size=greatest(size.cast("long"), lit(0)),
    )
    units = materialize(
        packed.groupBy("source", "ticket").agg(F.sum("size").alias("size"))
    )
    sources = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("entrants")
    )
    sources = _with_targets(
        materialize(_with_weights(sources, weights)), share, max_copies
    )
    sources = sources.withColumn(
        "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
    )

    candidates = lookup_join(units, sources, "source").withColumn(
        "mass", col("rate") % 1 * col("size")
    )
    max_candidates = sources.agg(F.max("entrants")).first()[0] or 0
    selected = _sample_extra_copies(
        candidates.filter(col("mass") > 0), max_candidates, seed, fan_in
    )

    base_copies = when(col("size") > 0, floor("rate")).otherwise(0)
    copies = (base_copies + col("won").cast("int")).cast("int").alias("copies")
    copy_counts = flag_matches(candidates, selected, "won").select(
        "source", "ticket", "source_size", "target", copies
    )
    plan_df = lookup_join(packed.drop("size"), copy_counts, ["source", "ticket"])
    return unpack_columns(
        plan_df,
        source_size=col("source_size"),
        target=col("target"),
        copies=col("copies"),
    )


def repeat_rows(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mixture`` output ``copies`` times, adding a zero-based ``copy`` index."""
    selected = plan_df.filter(col("copies") > 0)
    return selected.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
