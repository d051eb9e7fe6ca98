"""Bounded-memory sketches for distinct counts, heavy hitters, quantiles and a Bloom filter blocklist."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.time import utc_date
from postsieve.operators.joins import Lookup
from postsieve.sources.scratch import checkpoint_with_aggregates

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_BITS = 14


def build_daily_reach_sketches(messages: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of `messages` and `mailboxes` per relay and UTC delivery day."""
    return (
        messages.filter(F.col("relay").isNotNull())
        .groupBy("relay", utc_date(F.col("received_at")).alias("day"))
        .agg(
            F.hll_sketch_agg("message_id", HLL_BITS).alias("messages"),
            F.hll_sketch_agg("mailbox_id", HLL_BITS).alias("mailboxes"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct `messages` and `mailboxes` per relay across all the given days."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("messages", "mailboxes")
    )
    return sketches.groupBy("relay").agg(*estimates)


def find_heavy_hitter_relays(mails: DataFrame, share: float = 0.002) -> DataFrame:
    """Return (label, relay, mails, class_mails) for every relay with at least `share` of its class, and none below half that.

    A frequent-items sketch with m counters overestimates by less than 3.5 / m of the class, here an
    eighth of `share`. Sketches are merged in two stages, so no single task receives all of them.
    """
    num_counters = math.ceil(28 / share)
    top_k = math.ceil(2 / share)
    valid_mails = mails.filter(F.col("relay").isNotNull() & F.col("label").isNotNull())
    shards = valid_mails.withColumn(
        "shard", F.shiftright(F.spark_partition_id(), 8)
    ).groupBy("label", "shard")
    shards = shards.agg(
        F.expr(f"approx_top_k_accumulate(relay, {num_counters})").alias("sketch"),
        F.count("*").alias("n"),
    )
    top_by_class = shards.groupBy("label").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
        ).alias("top"),
        F.sum("n").alias("class_mails"),
    )
    candidates = top_by_class.select(
        "label", F.inline("top").alias("relay", "mails"), "class_mails"
    )
    return candidates.filter(F.col("mails") >= 0.75 * share * F.col("class_mails"))


def estimate_score_quantiles(
    scored: DataFrame, by: str, percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate the `score` at each percentile `pct` per `by` group, within 0.01% rank error. The `mails` count is exact."""
    quantiles = F.percentile_approx(
        "score", [percent / 100 for percent in percents], 10_000
    )
    summary = scored.groupBy(by).agg(
        F.count("*").alias("mails"), quantiles.alias("score")
    )
    exploded = summary.select(
        by,
        "mails",
        F.inline(F.arrays_zip(F.lit(list(percents)), "score")).alias("pct", "score"),
    )
    return exploded.select(by, "pct", "mails", "score")


@dataclass(frozen=True)
class Blocklist:
    """A blocked Bloom filter stored as a (page, words) table, built and probed without collecting it.

    Each relay sets six bits of one 64-bit word. At three relays per word that is under three bytes
    per relay, with a false positive rate of about 1 in 700.
    """

    pages: DataFrame
    words: int

    RELAYS_PER_WORD = 3
    WORDS_PER_PAGE = 64

    @classmethod
    def build(cls, relays: DataFrame) -> "Blocklist":
        relays, aggregates = checkpoint_with_aggregates(
            relays.select("relay"), relays=F.count("*")
        )
        num_words = max(math.ceil(aggregates["relays"] / cls.RELAYS_PER_WORD), 1024)
        nonzero_words = relays.groupBy(
            _bloom_word_index(num_words).alias("word_no")
        ).agg(F.bit_or(_bloom_bit_mask()).alias("bits"))
        page = F.expr(f"word_no div {cls.WORDS_PER_PAGE}")
        offset = F.col("word_no") % cls.WORDS_PER_PAGE
        sparse = F.map_from_entries(
            F.collect_list(F.struct(offset.cast("int"), "bits"))
        )
        pages = nonzero_words.groupBy(page.alias("page")).agg(sparse.alias("sparse"))
        offsets = F.sequence(F.lit(0), F.lit(cls.WORDS_PER_PAGE - 1))
        dense = F.transform(
            offsets, lambda i: F.coalesce(F.try_element_at("sparse", i), F.lit(0))
        )
        return cls(pages.select("page", dense.alias("words")), num_words)

    def check(self, mails: DataFrame) -> DataFrame:
        """Add a `blocked` flag based on `relay`. Listed relays are always blocked; null relays never are."""
        words = self.pages.select("page", F.posexplode("words").alias("place", "bits"))
        word_index = F.col("page") * self.WORDS_PER_PAGE + F.col("place")
        words = Lookup.of(words.select(word_index.alias("word_no"), "bits"), "word_no")
        joined = words.attach(
            mails.withColumn("word_no", _bloom_word_index(self.words))
        )
        is_blocked = F.col("relay").isNotNull() & F.col("bits").bitwiseAND(
            _bloom_bit_mask()
        ).eqNullSafe(_bloom_bit_mask())
        return joined.select(*mails.columns, is_blocked.alias("blocked"))


def _bloom_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("relay"), F.lit(num_words))


def _bloom_bit_mask() -> Column:
    """Return a mask of six bits, positioned by successive six-bit groups of a second hash."""
    bit_positions = (
        f"int(shiftright(xxhash64('bits', relay), {6 * group}) & 63)"
        for group in range(6)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
