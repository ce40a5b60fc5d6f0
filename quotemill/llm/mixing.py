"""Sample data sources to match target mixture weights.

A token budget is allocated top-down over a tree of domains, languages and sources, in proportion to the
weights of each node's children. A child is capped at ``max_epochs`` passes over its documents. Any shortfall
is redistributed to its siblings, and only what they cannot cover propagates up to the ancestors.

Each leaf is an infinite stream of its documents, with a new seeded shuffle for every epoch. The mixture is
the prefix of each stream that fills the leaf's budget. Full epochs need no ordering, so only the last is ranked.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.documents import row_key, map_column_values, deduplicate_documents
from quotemill.operators.joins import Lookup
from quotemill.workspace import materialize, release

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Data mixture configuration. Weights are relative to a node's siblings, and a weight of 0 excludes the node.

    Sources not listed in ``sources_by_domain`` belong to ``default_domain``. Any domain, language or source
    without a configured weight, including null, uses ``default_weight``. The budget is ``total_tokens``, which
    defaults to the token count of the corpus.
    """

    sources_by_domain: Mapping[str, Sequence[str]] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = chain(
            self.domain_weights.values(),
            self.language_weights.values(),
            self.source_weights.values(),
        )
        if (
            min(self.default_weight, self.total_tokens or 0, self.max_epochs, *weights)
            < 0
        ):
            raise ValueError(
                "weights, total_tokens and max_epochs must not be negative"
            )

    def domain(self) -> Column:
        """Return the domain of each row's ``source``."""
        domains = {
            source: domain
            for domain, sources in self.sources_by_domain.items()
            for source in sources
        }
        return map_column_values("source", domains, self.default_domain)

    def weight(self, level: str) -> Column:
        """Return the weight of each row's node at ``level``, which must be one of ``LEVELS``."""
        weights = (self.domain_weights, self.language_weights, self.source_weights)[
            LEVELS.index(level)
        ]
        return map_column_values(level, weights, self.default_weight).cast("double")


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. This is the default token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain``, ``epoch`` (from 0), ``draw`` and ``n_tokens``.

    Each leaf's stream is ordered by ``epoch`` and ``draw``. The last document of a leaf may exceed the budget;
    ``budgeted_tokens`` is the number of each row's tokens that fit within it. ``tokens`` is an expression for a
    document's token count, such as a tokenizer applied to its ``text``.

    Null is treated as a regular language or source. Texts with no tokens are dropped, and rows are deduplicated on
    ``doc_id`` and ``text``. A corpus too small for the budget is repeated ``max_epochs`` times. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_documents(docs)
    token_count = F.coalesce(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    keyed_docs = docs.select(
        "*", row_key(), config.domain().alias("domain")
    ).withColumn("leaf", _node_key(LEVELS))
    doc_sizes = materialize(
        keyed_docs.select("leaf", *LEVELS, "row_key", token_count.alias("n_tokens"))
    )
    leaves = doc_sizes.groupBy(*LEVELS).agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
    )
    budgets = materialize(
        allocate_leaf_budgets(materialize(leaves), config).withColumn(
            "leaf", _node_key(LEVELS)
        )
    )
    cutoffs = Lookup.of(
        _find_stream_cutoffs(
            doc_sizes, budgets.filter(F.col("budget") > 0), config.seed
        ),
        ["leaf"],
    )
    release(doc_sizes)

    in_last_epoch = _sampling_hash(config.seed, "last_epoch") <= F.col("last_draw")
    selected_docs = (
        cutoffs.join(keyed_docs)
        .withColumn("uses", F.col("last_epoch") + in_last_epoch.cast("int"))
        .filter("uses > 0")
    )
    epochs = F.when(F.col("n_tokens") > 0, F.sequence(F.lit(0), F.col("uses") - 1))
    doc_epochs = selected_docs.withColumn("n_tokens", token_count).withColumn(
        "epoch", F.explode(epochs)
    )
    samples = doc_epochs.withColumn("draw", _sampling_hash(config.seed, "epoch"))
    is_last = (F.col("epoch") == F.col("last_epoch")) & (
        F.col("draw") == F.col("last_draw")
    )
    budgeted_tokens = F.when(is_last, F.col("last_tokens")).otherwise(F.col("n_tokens"))
    return samples.select(
        *docs.columns,
        "domain",
        "epoch",
        "draw",
        "n_tokens",
        budgeted_tokens.alias("budgeted_tokens")
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``budget`` column to the per-leaf ``tokens`` totals. Leaves in a zero-weight subtree are dropped."""
    active_leaves = leaves.filter(
        F.least(*(config.weight(level) for level in LEVELS)) > 0
    )
    total_budget = F.coalesce(F.lit(config.total_tokens), F.sum("tokens"))
    budgets = leaves.agg(_node_key([]).alias("node"), total_budget.alias("budget"))
    for depth, level in enumerate(LEVELS):
        path = LEVELS[: depth + 1]
        nodes = active_leaves.groupBy(*path).agg(
            (F.sum("tokens") * config.max_epochs).alias("supply")
        )
        children = nodes.withColumns(
            {"node": _node_key(path[:-1]), "weight": config.weight(level)}
        ).join(budgets, "node")
        budgets = _allocate_child_budgets(children, level).select(
            _node_key(path).alias("node"), "budget"
        )
    return (
        active_leaves.withColumn("node", _node_key(LEVELS))
        .join(budgets, "node")
        .drop("node")
    )


def _allocate_child_budgets(children: DataFrame, level: str) -> DataFrame:
    """Replace the ``budget`` of the parent ``node`` with each child's share: min(supply, rate * weight), in whole tokens.

    Uses weighted max-min fair allocation. Each child yields a candidate rate, the remaining budget over the remaining
    weight, assuming the siblings exhausted before it contribute their full supply. The final rate is the maximum.
    """
    sibling_window = Window.partitionBy("node")
    ordered_window = sibling_window.orderBy(F.col("supply") / F.col("weight"), level)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.col(level).desc()
    )
    remaining_budget = F.col("budget") - (
        F.sum("supply").over(cumulative_window) - F.col("supply")
    )
    rates = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(reverse_window)
    )
    exact_shares = rates.withColumn(
        "exact",
        F.least(F.col("supply"), F.col("weight") * F.max("rate").over(sibling_window)),
    )
    running_totals = exact_shares.withColumn(
        "running", F.round(F.sum("exact").over(cumulative_window)).cast("long")
    )
    return running_totals.withColumn(
        "budget",
        F.least(
            "supply", F.col("running") - F.lag("running", 1, 0).over(ordered_window)
        ),
    )


def _find_stream_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return the epoch, sampling hash and budgeted token count of the document that fills each leaf's budget.

    A leaf's n documents are bucketed into about sqrt(n) bands by hash range. The per-band totals identify the band
    containing the cutoff, so only that band needs sorting.
    """
    last_epoch = F.expr("(budget - 1) div tokens")
    targets = budgets.select(
        "leaf",
        last_epoch.cast("int").alias("last_epoch"),
        (F.col("budget") - last_epoch * F.col("tokens")).alias("needed"),
        (63 - F.floor(F.log2("documents") / 2)).cast("int").alias("band_shift"),
    )
    hashed = (
        Lookup.of(targets, ["leaf"])
        .join(doc_sizes)
        .withColumn("draw", _sampling_hash(seed, "last_epoch"))
    )
    banded = hashed.withColumn("band", F.expr("shiftright(draw, band_shift)"))
    band_totals = banded.groupBy("leaf", "needed", "band").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_bands = Lookup.of(
        _find_cutoff_rows(band_totals, "band").select("leaf", "band", "needed"),
        ["leaf", "band"],
    )
    cutoffs = _find_cutoff_rows(cutoff_bands.join(banded.drop("needed")), "draw")
    return cutoffs.select(
        "leaf",
        "last_epoch",
        F.col("draw").alias("last_draw"),
        F.col("needed").alias("last_tokens"),
    )


def _find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row of each leaf where the running total of ``n_tokens`` reaches ``needed``.

    ``needed`` is replaced with the number of tokens still required from that row.
    """
    cumulative_window = (
        Window.partitionBy("leaf")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining_tokens = F.col("needed") - (
        F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")
    )
    return df.withColumn("needed", remaining_tokens).filter(
        F.col("needed").between(1, F.col("n_tokens"))
    )


def _sampling_hash(seed: int, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(epoch_col), "row_key")


def _node_key(path: Sequence[str]) -> Column:
    """Build a null-safe join key for the tree node at ``path``. Null is distinct from every string value."""
    return F.to_json(F.array(*path).cast("array<string>"))
