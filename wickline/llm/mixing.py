"""Sample a weighted mixture of data sources using hierarchical token budgets.

Documents are grouped into the leaves of a hierarchy, such as domain > language > source. The token
budget is allocated top-down in proportion to the weights. A node's shortfall is redistributed to
its siblings first, and moves up a level only if they cannot cover it together. Each leaf then
samples its documents in seeded random order, over multiple epochs if needed, until its budget is
reached. All row processing runs in the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wickline.llm.columns import WORD_PATTERN, attach, unique_column_name, sanitise_text
from wickline.llm.stages import settle, materialize_steps
from wickline.plans.joins import join_lookup

# Each leaf's random draws are split into 2 ** _BIN_BITS bins, so only the cutoff bin needs sorting.
_BIN_BITS = 14


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a grouping key and the relative weights of sibling nodes.

    Null keys and keys missing from ``weights`` use ``default``. A weight of 0 excludes the branch.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        return (col(self.key) if isinstance(self.key, str) else self.key).cast("string")

    def weight(self, node_name: Column) -> Column:
        cases = (
            when(node_name == key, float(weight))
            for key, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    *,
    budget: int | None = None,
    corpus_share: float | None = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``n_tokens``, ``epoch`` and ``draw``.

    The target size is ``budget`` tokens if set, otherwise ``corpus_share`` of the corpus, capped at
    what ``max_epochs`` passes can supply. If both are None, the result is the largest mixture that
    matches the top-level weights exactly. Token counts come from ``tokens_col`` if set, otherwise
    from the word count. Epochs are zero-based, and ``(epoch, draw)`` is the sampling order within a
    leaf. Documents are never truncated, so a leaf can exceed its budget, but by less than the
    length of its last document.

    Rows with no tokens (null or empty text, or a count that is null or below 1) are never sampled.
    Null is a valid node name. Rows with the same id and text get the same draw and are included or
    excluded together. Empty input gives empty output.
    """
    if not levels or max_epochs < 1 or (corpus_share or 0) < 0 or (budget or 0) < 0:
        raise ValueError("need a level, an epoch and a budget that is not negative")
    word_count = regexp_count(sanitise_text(text_col), lit(WORD_PATTERN))
    n_tokens = (col(tokens_col) if tokens_col else word_count).cast("long")
    path = array(*(level.name() for level in levels))
    row_hash = xxhash64(lit(seed), id_col, text_col)

    def compute_leaf_cutoffs() -> DataFrame:
        doc_sizes = docs.select(
            path.alias("path"), row_hash.alias("identity"), n_tokens.alias("n")
        )
        doc_sizes = settle(doc_sizes).filter("n > 0")
        leaves = settle(doc_sizes.groupBy("path").agg(F.sum("n").alias("supply")))
        if budget is not None:
            total = budget
        elif corpus_share is None:
            total = compute_balanced_budget(leaves, levels, max_epochs)
        else:
            total = round((leaves.agg(F.sum("supply")).first()[0] or 0) * corpus_share)
        return _compute_sampling_cutoffs(
            doc_sizes, settle(allocate_leaf_budgets(leaves, levels, total, max_epochs))
        )

    row_col = unique_column_name(docs, "_row")
    cutoff_col = unique_column_name(docs, "_stop")
    row, cutoff = col(row_col), col(cutoff_col)
    row_metadata = struct(
        path.alias("path"), row_hash.alias("identity"), n_tokens.alias("n")
    )
    in_last_epoch = _draw(row["identity"], cutoff["epoch"]) <= cutoff["draw"]
    n_epochs = cutoff["epoch"] + when(in_last_epoch, 1).otherwise(0)
    epochs = when((row["n"] > 0) & (n_epochs > 0), sequence(lit(0), n_epochs - 1))
    return (
        attach(
            docs.withColumn(row_col, row_metadata),
            row["path"],
            materialize_steps(compute_leaf_cutoffs),
            cutoff_col,
        )
        .withColumn("n_tokens", row["n"])
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", _draw(row["identity"], col("epoch")))
        .drop(row_col, cutoff_col)
    )


def compute_balanced_budget(
    leaves: DataFrame, levels: Sequence[MixLevel], max_epochs: int = 1
) -> int:
    """Return the token budget that exhausts the top-level node with the least supply per weight.

    ``leaves`` has the columns ``(path, supply)``.
    """
    node_name = col("path")[0]
    grouped = _with_level_weights(leaves, levels).groupBy(
        node_name, levels[0].weight(node_name).alias("weight")
    )
    node_supplies = grouped.agg(F.sum("supply").alias("supply"))
    tokens_per_epoch = node_supplies.agg(
        expr("min(supply / weight) * sum(weight)")
    ).first()[0]
    return round((tokens_per_epoch or 0) * max_epochs)


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixLevel],
    total_tokens: int,
    max_epochs: int = 1,
) -> DataFrame:
    """Allocate ``total_tokens`` to leaves ``(path, supply)``, returning ``(path, supply, budget)``.

    ``path`` holds one node name per level. Leaves in a zero-weight branch are excluded. Budgets are
    integers that sum to ``total_tokens``, or to the leaves' total capacity if that is smaller.
    """
    leaves = _with_level_weights(leaves, levels)
    budgets = None
    for depth, level in enumerate(levels):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .withColumn("parent", F.slice("path", 1, depth))
            .withColumn("weight", level.weight(col("path")[depth]))
        )
        if budgets is None:
            nodes = nodes.withColumn("inherited", lit(total_tokens))
        else:
            parent_budgets = budgets.selectExpr("path AS parent", "budget AS inherited")
            nodes = nodes.join(parent_budgets, "parent")
        budgets = _water_fill_siblings(nodes, col("supply") * max_epochs)
    return budgets


def _with_level_weights(leaves: DataFrame, levels: Sequence[MixLevel]) -> DataFrame:
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight(col("path")[depth]) > 0)
    return leaves


def _water_fill_siblings(nodes: DataFrame, capacity: Column) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, up to ``capacity``.

    Siblings saturate in order of capacity per weight. Each node yields a candidate water level by
    assuming that all earlier siblings are saturated and the rest share the remaining budget. The
    actual level is the maximum of these candidates.
    """
    weight = col("weight")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_cumulative_window = (
        Window.partitionBy("parent")
        .orderBy((capacity / weight).desc(), desc("path"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = col("inherited") - (
        F.sum(capacity).over(cumulative_window) - capacity
    )
    return (
        nodes.withColumn(
            "level", remaining_budget / F.sum(weight).over(reverse_cumulative_window)
        )
        .withColumn("share", least(capacity, F.max("level").over(full_window) * weight))
        .withColumn(
            "running", F.round(F.sum("share").over(cumulative_window)).cast("long")
        )
        .withColumn(
            "budget", col("running") - lag("running", 1, 0).over(sibling_window)
        )
        .select("path", "supply", least("budget", capacity).alias("budget"))
    )


def _compute_sampling_cutoffs(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each leaf's final partial epoch and the last draw sampled in it (null if none)."""
    leaves = budgets.select(
        "path",
        expr("budget div supply").cast("int").alias("epoch"),
        (col("budget") % col("supply")).alias("wanted"),
    )
    draws = (
        join_lookup(doc_sizes, leaves.filter("wanted > 0"), ["path"])
        .withColumn("draw", _draw(col("identity"), col("epoch")))
        .withColumn("bin", shiftright("draw", 64 - _BIN_BITS))
    )
    cutoff_bins = settle(_find_budget_cutoff(draws, "bin"))
    cutoff_draws = _find_budget_cutoff(
        join_lookup(draws.drop("wanted"), cutoff_bins, ["path", "bin"]), "draw"
    )
    cutoff = struct("epoch", "draw").alias("stop")
    return leaves.join(cutoff_draws, "path", "left").select("path", cutoff)


def _find_budget_cutoff(draws: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from rows with that value.
    """
    cumulative_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        draws.groupBy("path", "wanted", order_col)
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "wanted", col("wanted") - F.sum("n").over(cumulative_window) + col("n")
        )
        .filter("0 < wanted AND wanted <= n")
        .select("path", order_col, "wanted")
    )


def _draw(row_hash: Column, epoch: Column) -> Column:
    return xxhash64(row_hash, epoch)
