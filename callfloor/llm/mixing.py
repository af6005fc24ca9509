"""Sample a corpus to match target weights defined over a hierarchy such as domain, language and source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.functions.columns import ColumnLike, as_column, holds, total
from callfloor.llm.frames import restore_input_columns, nest_input_columns
from callfloor.operators.core.joins import Lookup
from callfloor.operators.core.ordering import add_prefix_sum
from callfloor.sources.scratch import stage_table

_SLICE_BITS = 10


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column holding a document's branch name, and the weights by name.

    Unlisted and null names use ``default``. Branches with weight 0 are excluded.
    """

    branch: ColumnLike
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            isfinite(weight) and weight >= 0
            for weight in [*self.weights.values(), self.default]
        ):
            raise InputError("mixing weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        """Return the weight of a branch relative to its siblings."""
        names = F.lit(list(self.weights)).cast("array<string>")
        weights = F.lit([float(weight) for weight in self.weights.values()]).cast(
            "array<double>"
        )
        return F.coalesce(
            F.try_element_at(F.map_from_arrays(names, weights), name),
            F.lit(float(self.default)),
        )


def word_count(text: ColumnLike) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(as_column(text), F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    token_count: ColumnLike,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens (by default, ``budget_share`` of the total) according to the mixture weights.

    Each leaf iterates over its documents in epochs, with a different seeded order per epoch, and stops at the
    document boundary nearest its budget from :func:`allocate_budget`. Returns one row per document and
    zero-based ``epoch`` in which it is sampled, with its ``n_tokens``. Only the per-leaf cutoff calculation
    requires a shuffle, and that shuffle excludes the text.

    Null branch names form their own branch. Null or negative token counts are treated as 0, and those documents
    are included if they sort before the cutoff. Documents are never truncated. The order is derived from
    ``doc_id`` and ``text``, so duplicate rows tie and are included or excluded together. Input columns that
    share a name with an output column are replaced. Empty input returns an empty DataFrame.
    """
    keyed_docs = nest_input_columns(
        docs,
        path=F.array(*[as_column(level.branch).cast("string") for level in levels]),
        identity=F.xxhash64("doc_id", "text"),
        n_tokens=F.greatest(as_column(token_count).cast("long"), F.lit(0)),
    )
    doc_sizes = stage_table(keyed_docs.drop("original"))
    leaves = stage_table(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
    )
    if budget is None:
        budget = round(budget_share * leaves.agg(total("supply")).first()[0])
    leaf_budgets = allocate_budget(leaves, levels, budget, max_epochs)
    epoch_plan = stage_table(
        leaf_budgets.selectExpr(
            "path", "budget DIV supply AS full_epochs", "budget % supply AS remainder"
        )
    )

    sort_key = F.xxhash64(F.lit(seed), "full_epochs", "identity")
    last_epoch = (
        Lookup.measured(epoch_plan, ["path"])
        .attach(doc_sizes, "identity", how="inner")
        .filter("remainder > 0")
    )
    cutoffs = stage_table(
        epoch_plan.join(
            _find_sampling_cutoffs(last_epoch.withColumn("place", sort_key)),
            "path",
            "left",
        )
    )
    in_last_epoch = (F.col("remainder") > 0) & ~holds(
        sort_key >= F.col("first_left_out")
    )
    num_epochs = (F.col("full_epochs") + in_last_epoch.cast("int")).cast("int")
    docs_with_cutoffs = Lookup.measured(cutoffs, ["path"]).attach(
        keyed_docs, "identity", how="inner"
    )
    sampled_docs = docs_with_cutoffs.filter(num_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1))
    )
    return restore_input_columns(sampled_docs, "n_tokens", "epoch")


def allocate_budget(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: float
) -> DataFrame:
    """Allocate a token ``budget`` to each leaf, given its ``path`` (one name per level) and token ``supply``.

    A node's budget is split among its children by weight, with each child capped at ``max_epochs`` times
    the tokens in its subtree. Any excess is redistributed to its siblings, and to the rest of the tree
    only once all siblings are at capacity. Leaves with no tokens or zero weight are excluded.
    """
    if not levels or budget < 0 or not max_epochs > 0:
        raise InputError(
            "mixing needs a level, a budget that is not negative and a positive number of epochs"
        )
    eligible_leaves = leaves.filter("supply > 0")
    for depth, level in enumerate(levels):
        eligible_leaves = eligible_leaves.filter(
            level.weight_of(F.col("path")[depth]) > 0
        )

    capacity = F.col("supply") * float(max_epochs)
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(capacity / F.col("weight"), "path")
    saturated_capacity = F.sum(capacity).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy((capacity / F.col("weight")).desc(), F.desc("path"))
    )
    # Water-filling: tokens per unit weight if only the preceding siblings saturate. The maximum is the actual rate.
    rate = (
        F.col("parent_budget") - F.coalesce(saturated_capacity, F.lit(0))
    ) / remaining_weight

    allocations = None
    for depth, level in enumerate(levels):
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth),
                    "weight": level.weight_of(F.col("path")[depth]),
                }
            )
        )
        if allocations is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(
                allocations.selectExpr("path AS parent", "budget AS parent_budget"),
                "parent",
            )
        weighted_share = F.col("weight") * F.max("rate").over(sibling_window)
        allocations = nodes.withColumn("rate", rate).withColumn(
            "budget", F.least(capacity, weighted_share)
        )
    return allocations.select(
        "path", "supply", F.round("budget").cast("long").alias("budget")
    )


def _find_sampling_cutoffs(docs: DataFrame) -> DataFrame:
    """Return the sort key (``place``) of each leaf's first document whose token midpoint exceeds ``remainder``.

    Sort keys are uniformly distributed hashes. Token totals over equal-width hash ranges identify the slice
    where a leaf's budget runs out, so only that slice needs sorting.
    """
    docs = docs.withColumn("slice", F.shiftright("place", 64 - _SLICE_BITS))
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy("slice")
    )
    slices = stage_table(
        docs.groupBy("path", "remainder", "slice")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.min("place").alias("place"))
        .withColumn("room", F.col("remainder") - cumulative_tokens + F.col("n_tokens"))
        .filter("n_tokens > room")
    )
    boundary_slices = Lookup.measured(
        slices.filter("room >= 0").select("path", "slice", "room"), ["path", "slice"]
    )
    by_sort_key = boundary_slices.attach(docs, "identity", how="inner").groupBy(
        "path", "room", "place"
    )
    prefix_sums = add_prefix_sum(
        stage_table(by_sort_key.agg(F.sum("n_tokens").alias("size"))),
        ["path"],
        ["place"],
        "size",
        "before",
    )
    over_budget = prefix_sums.filter("2 * before + size > 2 * room").select(
        "path", "place"
    )
    later_slices = slices.filter("room < 0").select("path", "place")
    return (
        over_budget.union(later_slices)
        .groupBy("path")
        .agg(F.min("place").alias("first_left_out"))
    )
