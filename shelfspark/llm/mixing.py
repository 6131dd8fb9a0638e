"""Mixing sources to target weights, by Pareto order sampling (Rosén, 1997).

Sizes are counted in words. A source whose target is 1.6 times its size gives one certain copy of
every document, and a sample for the remaining 0.6. In that sample each document has an inclusion
probability in proportion to its preference. Documents are ranked by the odds of a uniform draw
divided by their inclusion odds, and the sample is the start of that order. Its size is fixed in
words: it ends where it comes nearest to the target, which it misses by half a document at most.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from shelfspark.llm.columns import word_count
from shelfspark.llm.rows import doc_id, scratch_tables, row_struct
from shelfspark.operators.joins import lookup
from shelfspark.operators.ordering import (
    add_row_numbers,
    apply_window_scans,
    range_partition_and_sort,
    sum_preceding_rows,
)
from shelfspark.sources.storage import checkpoint

_BROADCAST_BYTES = 16 << 20
_PLAN_ROW_BYTES = 100

# Adds a ``weight`` to a table with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Weigh sources by name. ``None`` names the documents that have no source."""
    weight = coalesce(
        *(
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ),
        lit(float(others)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Deal out the weights, again and again, to the sources in code point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ordered = add_row_numbers(
            range_partition_and_sort(sources, asc_nulls_last("source")), "place"
        )
        turn = (col("place") - 1) % len(weights)
        weight = lit([float(w) for w in weights])[turn]
        return ordered.select(*sources.columns, weight.alias("weight"))

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """How to mix.

    The sources share ``volume`` times the corpus's words by weight. None gets more than
    ``max_epochs`` times its own words, and the excess goes to the others by weight. ``preference``
    turns a document's size into a positive number; by default stubs are drawn less often.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_epochs: float = 2.0
    preference: Callable[[Column], Column] = log1p
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "volume must not be negative, and max_epochs must be positive"
            )


def allocate_copies(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For each row, the ``copies`` that the mix takes, with its ``size`` and its source's figures.

    Those are ``source``, ``source_size`` and ``target``. Null is a source like any other. A null
    or empty text has no words and is never taken. The draw depends on the seed, ``doc_id`` and size
    alone, so reruns agree. Rows of a source that are equal in both share a rank, and if the sample
    ends there it takes as many of them as it needs. Other columns are ignored, and no rows give no
    rows.
    """
    sized = checkpoint(_compute_doc_sizes(docs))
    allocated = _with_copies(sized, _build_sampling_plan(sized, recipe), recipe)
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The rows with all their columns, each as often as ``allocate`` takes it."""
    plan = _build_sampling_plan(checkpoint(_compute_doc_sizes(docs)), recipe)
    rows = _with_copies(_compute_doc_sizes(docs, row_struct()), plan, recipe)
    return rows.select(inline(array_repeat("row", col("copies").cast("int"))))


def _compute_doc_sizes(docs: DataFrame, *more: Column) -> DataFrame:
    # A generator counts the words once, where a plain column could be inlined into each use.
    size = explode(array(word_count("text")))
    return docs.select(doc_id(), "source", *more, size.alias("size"))


def _build_sampling_plan(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source: its ``target``, ``whole`` copies, sampling ``rate`` and ``last`` rank taken.

    ``n_tied_taken`` is null unless only some of the rows with that last rank are taken.
    """
    size = col("size")
    with scratch_tables() as keep:
        sources = sized.groupBy("source").agg(
            F.sum(size).alias("source_size"),
            # Summed as decimals, which gives the same total in any order.
            F.sum(when(size > 0, size * recipe.preference(size)).cast("decimal(38,6)"))
            .cast("double")
            .alias("preferred_size"),
        )
        targets = keep(
            _with_sampling_rates(_with_targets(keep(recipe.weigh(sources)), recipe))
        )
        candidates = lookup(
            sized.filter(size > 0), targets, ["source"], match_nulls=True
        )
        ranked = candidates.filter(col("rest") > 0).groupBy(
            "source", "rest", _sampling_rank(recipe).alias("rank")
        )
        cuts = _find_rank_cutoffs(ranked.agg(count("*").alias("n_rows")))
        return checkpoint(lookup(targets, cuts, ["source"], match_nulls=True))


def _find_rank_cutoffs(ranks: DataFrame) -> DataFrame:
    """Where the words of each source's order come nearest to its ``rest``."""
    size, n_rows = col("rank.size"), col("n_rows")
    in_order = range_partition_and_sort(ranks, "source", "rank")
    drawn = apply_window_scans(
        in_order, ["source"], before=sum_preceding_rows(n_rows * size)
    )
    n_fitting = floor((col("rest") - col("before")) / size + 0.5)
    n_tied_taken = F.min(when(n_fitting < n_rows, n_fitting)).alias("n_tied_taken")
    by_source = drawn.filter(n_fitting > 0).groupBy("source")
    return by_source.agg(F.max("rank").alias("last"), n_tied_taken)


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its ceiling."""
    weight = col("weight")
    ceiling = col("source_size") * float(recipe.max_epochs)
    level = 0.0
    while True:
        is_full = weight * level >= ceiling
        n_words, full_words, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_full, ceiling)),
            F.sum(when(~is_full, weight)),
        ).first()
        raised = (
            (recipe.volume * n_words - (full_words or 0)) / open_weight
            if open_weight
            else 0.0
        )
        if raised <= level:
            return sources.withColumn("target", least(weight * level, ceiling))
        level = raised


def _with_sampling_rates(targets: DataFrame) -> DataFrame:
    whole = coalesce(floor(try_divide("target", "source_size")), lit(0))
    rest = col("target") - whole * col("source_size")
    rate = try_divide(rest, col("preferred_size"))
    return targets.withColumns({"whole": whole, "rest": rest, "rate": rate})


def _sampling_rank(recipe: MixConfig) -> Column:
    """Random odds over inclusion odds. It is 0 for a document that is certain to be included."""
    bits = shiftrightunsigned(xxhash64(lit(recipe.seed), "doc_id", "size"), 12)
    draw = (bits + 0.5) / 2.0**52
    inclusion = least(col("rate") * recipe.preference(col("size")), lit(1.0))
    odds = try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)
    return struct(coalesce(odds, lit(float("inf"))).alias("odds"), "doc_id", "size")


def _with_copies(sized: DataFrame, plan: DataFrame, recipe: MixConfig) -> DataFrame:
    row_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    plan_bytes, n_ties = plan.agg(
        F.sum(row_bytes + _PLAN_ROW_BYTES), count("n_tied_taken")
    ).first()
    if (plan_bytes or 0) <= _BROADCAST_BYTES:
        plan = broadcast(plan)
    rows = lookup(sized, plan, ["source"], match_nulls=True)
    is_drawn = coalesce(_sampling_rank(recipe) <= col("last"), lit(False))
    if not n_ties:
        return rows.withColumn("copies", _copy_count(is_drawn))
    is_tied = col("n_tied_taken").isNotNull() & _sampling_rank(recipe).eqNullSafe(
        col("last")
    )
    untied = rows.filter(~is_tied).withColumn("copies", _copy_count(is_drawn))
    return untied.unionByName(_break_ties(rows.filter(is_tied), sized.columns))


def _break_ties(tied: DataFrame, content: Sequence[str]) -> DataFrame:
    """Draw the first ``n_tied_taken`` rows of each source, in an order fixed by their content."""
    shuffled = xxhash64(to_json(struct(*content)))
    # The serial number lets rows that are equal in every column spread over several slices.
    turns = tied.withColumns(
        {"turn": shuffled, "serial": monotonically_increasing_id()}
    )
    in_order = range_partition_and_sort(checkpoint(turns), "source", "turn", "serial")
    counted = apply_window_scans(
        in_order, ["source"], n_ahead=sum_preceding_rows(lit(1))
    )
    copies = _copy_count(col("n_ahead") < col("n_tied_taken"))
    return counted.select(*tied.columns, copies.alias("copies"))


def _copy_count(is_drawn: Column) -> Column:
    return when(col("size") > 0, col("whole") + is_drawn.cast("long")).otherwise(0)
