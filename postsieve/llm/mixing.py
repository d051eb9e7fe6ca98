"""Mix sources according to target weights, using only DataFrame operations.

The word budget is allocated by weight, with each source capped at a maximum number of epochs. A source first
contributes as many full epochs as fit in its target. The remainder is a weighted sample without replacement (Efraimidis
and Spirakis, "Weighted random sampling with a reservoir", 2006): each document gets an exponentially distributed key
divided by its quality, and documents are selected in key order until their running total reaches the remaining target.

Running totals are computed over range partitions, so a large source is spread across many tasks and the number of
sources is unlimited. Texts are never shuffled: sampling produces one cutoff key per source, which is applied map-side.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, draw
from postsieve.llm.staging import write_to_staging
from postsieve.operators.joins import Lookup
from postsieve.operators.ordering import aggregate_preceding_rows, add_row_numbers
from postsieve.sources.scratch import checkpoint, checkpoint_with_aggregates

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    `weights` maps sources to weights, and omitted sources get 0. A sequence of weights is assigned round-robin to the
    sources in code point order, with the null source last. `budget` is the size of the mix as a multiple of the corpus
    size. Any share that a source cannot supply within `max_epochs` is redistributed by weight among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget that are not negative, and at least one epoch"
            )


def letter_ratio(text: Column) -> Column:
    """Return the fraction of characters that are letters or whitespace, as a cheap quality heuristic."""
    return 1 - F.try_divide(F.regexp_count(text, F.lit(r"[^\p{L}\s]")), F.length(text))


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each document go into the mix.

    Returns one row per input row: doc_id, size (word count), source_size, target (for its source), taken (size times
    copies) and copies.

    Documents are never split, so a source misses its target by at most half a document. A higher `quality` makes a
    document more likely to be sampled for the final, partial epoch; without it, sampling is uniform. Null, NaN and
    non-positive qualities rank last. The null source is treated like any other. A null or blank text has size 0 and no
    copies. Duplicate rows and rows with a null doc_id are separate documents. Only duplicate rows tie, and any of them
    may be the one sampled. Very long texts only have their words counted. Other columns are ignored, and empty input
    returns no rows.
    """
    copy_counts = _compute_copy_counts(
        docs, F.struct(F.col("doc_id").cast("bigint")), config, quality
    )
    words_taken = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(
        "row.*", "size", "source_size", "target", words_taken, "copies"
    ).toDF("doc_id", "size", "source_size", "target", "taken", "copies")


def mix_documents(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated according to its copy count from `plan_mix`."""
    copy_counts = _compute_copy_counts(docs, F.struct("*"), config, quality).filter(
        F.col("copies") > 0
    )
    return copy_counts.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_copy_counts(
    docs: DataFrame, carried: Column, config: MixConfig, quality: Column | None
) -> DataFrame:
    text = F.col("text").cast("string")
    random_bits = draw(
        F.xxhash64(F.col("doc_id").cast("bigint"), text), config.seed, "mix"
    )
    exponential = -F.log((F.shiftrightunsigned(random_bits, 11) + 1) / 2.0**53)
    sampling_weight = (
        F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    staged_docs = write_to_staging(
        docs.select(
            carried.alias("row"),
            _source_sort_key(F.col("source").cast("string")).alias("source"),
            F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN)))
            .cast("bigint")
            .alias("size"),
            (exponential / F.greatest(sampling_weight, F.lit(_MIN_QUALITY))).alias(
                "key"
            ),
            # Only duplicate rows share a key, so an arbitrary tiebreaker is safe.
            F.monotonically_increasing_id().alias("tie"),
        )
    )
    targets = Lookup.of(_compute_source_targets(staged_docs, config), "source")
    non_empty_docs = staged_docs.select("source", "key", "tie", "size").filter(
        F.col("size") > 0
    )
    running_totals = aggregate_preceding_rows(
        non_empty_docs, ["source"], ["key", "tie"], before=(F.sum, F.col("size"))
    )
    fits_target = F.zeroifnull("before") + F.col("size") / 2 <= F.col("target") - F.col(
        "epochs"
    ) * F.col("source_size")
    sort_key = F.struct("key", "tie")
    cutoffs = (
        targets.attach(running_totals)
        .filter(fits_target)
        .groupBy("source")
        .agg(F.max(sort_key).alias("cutoff"))
    )
    docs_with_cutoffs = Lookup.of(
        targets.table.join(cutoffs, "source", "left"), "source"
    ).attach(staged_docs)
    copies = F.col("epochs") + F.when(sort_key <= F.col("cutoff"), 1).otherwise(0)
    return docs_with_cutoffs.withColumn(
        "copies", F.when(F.col("size") > 0, copies).otherwise(0)
    )


def _source_sort_key(source: Column) -> Column:
    """Return a non-null key that preserves the order of the sources, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _compute_source_targets(staged_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return source, source_size, target and epochs (the number of full epochs) for each source.

    Uses water-filling: each source gets its weight times a common level, up to its cap. Sources are sorted by the level
    at which they reach their cap. Each yields a candidate level by assuming that only the preceding sources are capped,
    and the true level is the largest candidate.
    """
    sources = _assign_weights(
        checkpoint(
            staged_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        ),
        config.weights,
    )
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    sources, totals = checkpoint_with_aggregates(
        sources, size=F.sum("source_size"), weight=F.sum(weight)
    )
    active_sources = sources.filter(weight > 0).withColumns(
        {"everyone": F.lit(0), "full_at": cap / weight}
    )
    active_sources = aggregate_preceding_rows(
        active_sources,
        ["everyone"],
        ["full_at", "source"],
        full=(F.sum, cap),
        spent=(F.sum, weight),
    )
    remaining_words = config.budget * (totals["size"] or 0) - F.zeroifnull("full")
    remaining_weight = F.greatest(
        (totals["weight"] or 0.0) - F.zeroifnull("spent"), weight
    )
    level = (
        active_sources.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(cap, weight * level)
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(
            *(_source_sort_key(F.lit(source).cast("string")) for source in weights)
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, "source"))
        )
    ranked, _ = add_row_numbers(sources, ["source"], "rank")
    return ranked.withColumn(
        "weight",
        F.lit([float(w) for w in weights])[(F.col("rank") % len(weights)).cast("int")],
    )
