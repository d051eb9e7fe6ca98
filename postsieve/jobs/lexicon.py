"""Jobs that improve the lexicon and evaluate the gain. A published `lexicon` can be used as input to any job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED
from postsieve.operators.boundaries import (
    HELD_OUT_FRACTION,
    build_boundary_report,
    is_hidden,
    drop_single_char_runs,
)
from postsieve.operators.lexicon import discover_words, reestimate
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.operators.unseen_words import GuessingSegmenter
from postsieve.sources.scratch import scratch_scope
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus


@scratch_scope()
def adapt_lexicon(corpus: Corpus, output: str) -> DataFrame:
    """Re-estimate word frequencies on the training set. Returns word, start_freq and freq."""
    adapted_lexicon = reestimate(corpus.lexicon, corpus.mail("train").select("text"))
    store = Store(corpus.spark, output)
    store.put("lexicon", adapted_lexicon.select("word", "freq"))
    store.commit()
    return adapted_lexicon


@scratch_scope()
def extend_lexicon(corpus: Corpus, output: str) -> Store:
    """Add out-of-vocabulary words from the training set to the lexicon. `new_words` lists them with their statistics."""
    store = Store(corpus.spark, output)
    new_words = store.put(
        "new_words", discover_words(corpus.lexicon, corpus.mail("train").select("text"))
    )
    store.put("lexicon", corpus.lexicon.unionByName(new_words.select("word", "freq")))
    store.commit()
    return store


@scratch_scope()
def compare_segmenters(
    corpus: Corpus,
    output: str,
    share: float = HELD_OUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a `share` of the lexicon's longer words and publish each segmenter's dev set metrics as `boundaries`.

    'plain' has no out-of-vocabulary handling, 'guessed' re-segments runs of single characters, 'discovered' adds words
    discovered in the training set, and 'both' applies discovery followed by re-segmentation. Segmentation with the full
    lexicon is the reference. Single-character runs in the reference have no ground truth and are excluded, so the report
    does not measure how often a method merges them incorrectly.
    """
    is_held_out = partial(is_hidden, share=share, seed=seed)
    reduced_lexicon = corpus.lexicon.filter(~is_held_out(F.col("word")))
    store = Store(corpus.spark, output)
    new_words = store.put(
        "new_words",
        discover_words(reduced_lexicon, corpus.mail("train").select("text")),
    )
    extended_lexicon = reduced_lexicon.unionByName(new_words.select("word", "freq"))
    segmenters = {
        "plain": build_han_segmenter(reduced_lexicon),
        "guessed": GuessingSegmenter(reduced_lexicon),
        "discovered": build_han_segmenter(extended_lexicon),
        "both": GuessingSegmenter(extended_lexicon),
    }
    reference = build_han_segmenter(corpus.lexicon).words(
        corpus.mail("dev").select("text")
    )
    reference = reference.withColumn("words", drop_single_char_runs(F.col("words")))
    report = store.put(
        "boundaries", build_boundary_report(reference, segmenters, is_held_out)
    )
    store.commit(hidden_share=share, seed=seed)
    return report
