"""Resample corpus sources to target weights using hash thresholds, without sorting any documents.

If a source's target is 1.4 times its size, every document is included once, and a second time if its
hash is below the threshold that covers 0.4 of the source's words. The threshold is found with
histograms: word counts are summed by source and hash bucket, and only the bucket where the cumulative
count reaches the budget is subdivided. Samples are nested: for a given seed, a larger target selects
a superset of what a smaller one selects.

Implemented entirely with DataFrame expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.tables import join_lookup, join_lookup_nested
from ludex.operators.ordering import with_row_number
from ludex.scratch import materialize, materialize_and_count, run_and_materialize

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for a source mix.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is assigned round-robin
    to the sources in code-point order, nulls last. The total budget, ``total_share`` times the corpus
    word count, is split between sources by weight. Each source is capped at ``max_epochs`` times its
    own word count, and any shortfall is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs at least one weight, and none of its numbers may be negative."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    Returns ``doc_id, source, size, source_size, target, copies`` for each ``doc_id, source, text`` row.
    ``size`` is the word count, split on ASCII whitespace, and ``copies`` is the number of times the
    document is sampled. Each source's sampled word count is within half a document of its ``target``.

    Null text counts as zero words, and a null source is treated as a separate source. A source with no
    words contributes nothing. Rows with the same id (including null) and text are counted separately
    but get the same number of copies. Empty input returns an empty result. Other columns are ignored.
    """

    def build_plan() -> DataFrame:
        doc_stats = materialize(_measure(docs, config))
        with_thresholds = join_lookup(
            doc_stats, _compute_sampling_thresholds(doc_stats, config), "key"
        )
        copies = _copy_count(F.col("draw")).alias("copies")
        return with_thresholds.select(
            "doc_id", "source", "size", "source_size", "target", copies
        )

    return run_and_materialize(docs.sparkSession, build_plan)


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row of ``docs`` as many times as ``plan_mix`` specifies, with all columns unchanged."""
    thresholds = run_and_materialize(
        docs.sparkSession,
        lambda: _compute_sampling_thresholds(
            materialize(_measure(docs, config)), config
        ),
    )
    with_thresholds = join_lookup_nested(
        docs, _source_key(F.col("source")), thresholds, "key"
    )
    copies = _copy_count(_sample_hash(F.col("row.doc_id"), F.col("row.text"), config))
    return with_thresholds.select(
        "row", F.explode(F.array_repeat(F.lit(True), copies))
    ).select("row.*")


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, nulls last."""
    return F.nvl(F.concat(F.lit("+"), source), F.lit("-"))


def _sample_hash(doc_id: Column, text: Column, config: MixConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), doc_id, text), 64 - _SAMPLE_HASH_BITS
    )


def _copy_count(sample_hash: Column) -> Column:
    return (F.col("epochs") + (sample_hash < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _measure(docs: DataFrame, config: MixConfig) -> DataFrame:
    # In the JVM, \S matches anything except space and the five control characters from tab to carriage return.
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))).cast("long")
    key = _source_key(F.col("source"))
    sample_hash = _sample_hash(F.col("doc_id"), F.col("text"), config)
    return docs.select(
        "doc_id",
        "source",
        key.alias("key"),
        word_count.alias("size"),
        sample_hash.alias("draw"),
    )


def _assign_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        pairs = (
            (_source_key(F.lit(source)), F.lit(float(weight)))
            for source, weight in config.weights.items()
        )
        weight = F.zeroifnull(
            F.try_element_at(F.create_map(*chain.from_iterable(pairs)), F.col("key"))
        )
        return materialize(sources.withColumn("weight", weight))
    weight = F.lit([float(weight) for weight in config.weights])[
        F.col("place") % len(config.weights)
    ]
    return (
        with_row_number(sources, ["key"], "place")
        .withColumn("weight", weight)
        .drop("place")
    )


def _compute_target_sizes(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until no more sources reach their cap."""
    max_words = F.col("source_size") * float(config.max_epochs)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            # Decimal sums are order-independent, so reruns give bit-identical results.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            break
        next_scale = (
            config.total_share * total_words - config.max_epochs * capped_words
        ) / float(uncapped_weight)
        if next_scale <= scale:
            break
        scale = next_scale
    return sources.select(
        "key",
        "source_size",
        F.least(F.col("weight") * scale, max_words).alias("target"),
    )


def _compute_sampling_thresholds(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, its full ``epochs``, and the hash ``threshold`` that samples the remainder."""
    sources = _assign_weights(
        doc_stats.groupBy("key").agg(F.sum("size").alias("source_size")), config
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = _compute_target_sizes(sources, config).withColumn("epochs", epochs)
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    pending = targets.filter(budget > 0).select(
        "key", budget.alias("budget"), F.lit(0).cast("long").alias("bucket")
    )
    resolved = targets.filter(budget <= 0).select(
        "key", F.lit(0).cast("long").alias("threshold")
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries, n_pending = materialize_and_count(
            _refine_thresholds(doc_stats, pending, shift), F.isnull("threshold")
        )
        resolved = resolved.union(
            boundaries.filter(F.isnotnull("threshold")).select("key", "threshold")
        )
        pending = boundaries.filter(F.isnull("threshold")).drop("threshold")
        if not n_pending:
            break
    return materialize(targets.join(resolved, "key"))


def _refine_thresholds(
    doc_stats: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Subdivide each source's boundary ``bucket`` and find the sub-bucket that exhausts its ``budget``.

    ``threshold`` is null until that sub-bucket contains a single hash value. It then includes or
    excludes that value, whichever brings the word count closer to the budget.
    """
    in_bucket = F.shiftright("draw", shift + _BUCKET_BITS) == F.col("bucket")
    histogram = (
        join_lookup(
            doc_stats.filter("size > 0").select("key", "size", "draw"),
            pending,
            "key",
            "inner",
        )
        .filter(in_bucket)
        .groupBy("key", "budget", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    window = Window.partitionBy("key").orderBy("bucket")
    remaining = F.col("budget") - (F.sum("words").over(window) - F.col("words"))
    bucket_budgets = histogram.withColumns(
        {"budget": remaining, "is_last": F.isnull(F.lead("bucket").over(window))}
    )
    boundaries = bucket_budgets.filter("budget > 0 and (budget <= words or is_last)")
    threshold = F.col("lowest") + (2 * F.col("budget") >= F.col("words")).cast("long")
    has_single_hash = F.col("lowest") == F.col("highest")
    return boundaries.select(
        "key", "budget", "bucket", F.when(has_single_hash, threshold).alias("threshold")
    )
