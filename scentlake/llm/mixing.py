"""Mix sources to target weights using pivotal sampling (dependent rounding; Deville and Tillé, Biometrika 1998).

A source's target gives each of its documents an expected copy count, such as 1.4. The integer part is always
included. Fractional parts are rounded pairwise: two documents transfer mass (expected word count) in a random
direction that preserves both expectations, until one fraction reaches 0 or 1. Total mass is conserved, so the
source meets its target, whereas independent sampling would only meet it in expectation.

Implemented entirely with built-in Spark expressions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.llm.tables import pack_rows, stored, deterministic_uniform, unpack_rows
from scentlake.operators.keyed import join_null_safe
from scentlake.operators.running import with_range_buckets, with_preceding_aggregates

MAX_COPIES = 3
FAN_IN = 256

# Adds a weight column to a DataFrame with one row per source.
Weighting = Callable[[DataFrame], DataFrame]

_INITIAL_SAMPLING_STATE_SQL = "named_struct('held', named_struct('row', 0L, 'size', 0L, 'mass', 0D, 'lot', 0L), 'winners', array())"
_SAMPLING_STATE_TYPE = "struct<held struct<row bigint, size bigint, mass double, lot bigint>, winners array<bigint>>"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to `default`."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_cols = ["unnamed", "source"]
        bucketed = stored(
            with_range_buckets(
                sources.withColumn("unnamed", F.col("source").isNull()), order_cols
            )
        )
        ranked = with_preceding_aggregates(
            bucketed, [], order_cols, F.col("stretch"), place=(F.sum, F.lit(1))
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("place") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a target column to `sources` (source_size, weight), allocating `share` times the total size by weight.

    Each target is capped at `max_copies` times its source's size. Any excess is redistributed by weight until no
    target exceeds its cap.
    """
    size = F.col("source_size").cast("double")
    weight = F.col("weight")
    cap, scale = size * max_copies, 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining_budget = F.sum(size) * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _pivotal_sampling_step(standing: Column, entry: Column) -> Column:
    """Transfer mass between the pending document and the next one until either is selected or rejected."""
    pending = standing["held"]
    incoming = entry["unit"]
    total_mass = pending["mass"] + incoming["mass"]
    lower = F.greatest(total_mass - incoming["size"], F.lit(0.0))
    upper = F.least(total_mass, pending["size"])
    uniform = deterministic_uniform(entry["draw"])

    def transfer(recipient: Column, donor: Column) -> Column:
        recipient_selected = F.struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("held"),
            F.array_append(standing["winners"], recipient["row"]).alias("winners"),
        )
        donor_rejected = standing.withField(
            "held", recipient.withField("mass", total_mass)
        )
        return F.when(total_mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    return F.when(
        uniform * (upper - lower) < pending["mass"] - lower, transfer(pending, incoming)
    ).otherwise(transfer(incoming, pending))


def _sample_fractional_copies(
    units: DataFrame, max_docs_per_source: int, fan_in: int
) -> DataFrame:
    """Return the row ids of the sampling units (source, n_docs, unit) whose fractional copy is rounded up.

    Runs a tree aggregation per source. Each node resolves about `fan_in` units and passes its one pending unit to
    the next level.
    """
    selected = units.select("unit.row").limit(0)
    docs_per_node = 1
    while docs_per_node < max_docs_per_source:
        docs_per_node *= fan_in
        draw = F.xxhash64("unit.lot", F.lit(docs_per_node))
        node = F.pmod(draw, F.ceil(F.col("n_docs") / docs_per_node)).alias("node")
        entries = F.sort_array(F.collect_list(F.struct(draw.alias("draw"), "unit")))
        state = F.aggregate(
            entries,
            F.expr(_INITIAL_SAMPLING_STATE_SQL).cast(_SAMPLING_STATE_TYPE),
            _pivotal_sampling_step,
        ).alias("standing")
        nodes = stored(units.groupBy("source", "n_docs", node).agg(state))
        selected = selected.union(nodes.select(F.explode("standing.winners")))
        units = nodes.select("source", "n_docs", F.col("standing.held").alias("unit"))
    return selected.union(
        units.filter(2 * F.col("unit.mass") > F.col("unit.size")).select("unit.row")
    )


def with_copy_counts(
    docs: DataFrame,
    size: Column,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row of `docs` (doc_id, source) to include in the mix.

    Returns every row with size, source_size, target (per source) and copies added, replacing any columns of the same
    name. The copy count is the source's target divided by its size, rounded up or down. Each source's last pending
    document is rounded to the nearest count, so the source misses its target by at most half a document.

    A null source is treated as a regular source. Null sizes count as 0, and rows of size 0 are never sampled.
    Duplicate rows are treated as separate documents. Results are deterministic regardless of partitioning, except
    that rows with the same doc_id, source and size may swap results.
    """
    size = F.coalesce(size, F.lit(0)).cast("bigint")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "source", size)
    row_id = F.monotonically_increasing_id()
    packed = stored(
        pack_rows(
            docs, row=row_id, source=F.col("source"), size=size, likeness=row_hash
        )
    )
    sources = stored(
        packed.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
    )
    targets = with_targets(stored(weighting(sources)), share, max_copies)
    rate = F.least(
        F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(max_copies)
    )

    non_empty = packed.drop("doc").filter(F.col("size") > 0)
    partition_id = F.shiftright("row", 33)
    numbered = with_preceding_aggregates(
        non_empty, ["likeness"], ["row"], partition_id, twins=(F.sum, F.lit(1))
    )
    mass = (rate - F.floor(rate)) * F.col("size")
    sampling_key = F.xxhash64("likeness", "twins")
    unit = F.struct("row", "size", mass.alias("mass"), sampling_key.alias("lot")).alias(
        "unit"
    )
    units = (
        join_null_safe(numbered, targets, ["source"])
        .filter(mass > 0)
        .select("source", "n_docs", unit)
    )
    selected = _sample_fractional_copies(
        units, sources.agg(F.max("n_docs")).first()[0] or 0, fan_in
    ).withColumn("extra", F.lit(1))

    copy_counts = join_null_safe(packed.drop("doc"), targets, ["source"]).join(
        selected, "row", "left"
    )
    copies = (
        F.when(F.col("size") > 0, F.floor(rate) + F.coalesce("extra", F.lit(0)))
        .otherwise(0)
        .cast("int")
    )
    copy_counts = copy_counts.select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )
    output_cols = {name: F.col(name) for name in copy_counts.columns[1:]}
    return unpack_rows(
        packed.select("row", "doc").join(copy_counts, "row"), **output_cols
    )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Explode the output of `with_copy_counts` into one row per copy, numbered from 1 in the copy column."""
    return docs.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
