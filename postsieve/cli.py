"""Command-line interface. Run with `python -m postsieve <command> ...` or through spark-submit."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from postsieve.functions.chance import DEFAULT_SEED
from postsieve.jobs import (
    backtest,
    classifiers,
    features,
    file_training,
    ingest,
    lexicon,
    mail_files,
    release,
    report_labels,
    rules,
    split,
    stacks,
    training,
    updates,
)
from postsieve.operators.boundaries import HELD_OUT_FRACTION
from postsieve.operators.committee import NUM_GROUPS
from postsieve.operators.ensemble import TrainingConfig
from postsieve.operators.logistic import GradientDescentConfig
from postsieve.operators.reputation import build_reputation_lookup
from postsieve.operators.sampling import SAMPLE_FRACTION, TRAIN_FRACTION
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.session import build_session
from postsieve.sources.models import load_text_filter
from postsieve.sources.store import Store
from postsieve.sources.tables import SCHEMAS, Corpus, read_labeled_mail
from postsieve.streaming import accuracy, bursts, feedback, files, live_filter, serving

Command = Callable[[SparkSession, Namespace], object]

_ARGUMENT_SPECS = {
    "tables": {"help": "folder of input tables, each named <table>.parquet"},
    "table": {"help": "a Parquet table of mail"},
    "source": {"help": "a CSV file or a folder of them"},
    "landing": {"help": "folder in which CSV exports land"},
    "manifests": {
        "help": "folder of text files that name landed exports, such as labeled/header/7.csv, one per line"
    },
    "model": {"help": "folder of a saved model"},
    "output": {"help": "folder in which the results are published"},
    "collection": {
        "help": "name of this collection; a name that was applied before is skipped"
    },
    "name": {
        "help": "module and function in postsieve.plans, such as rules.spam_rings"
    },
    "version": {
        "type": int,
        "help": "number of the release, as in the column `release` of served verdicts",
    },
    "--learn": {
        "metavar": "TABLES",
        "help": "also keep a filter current, with this folder's lexicon and stop_list",
    },
    "--stop-list": {
        "help": "text file with one stop word per line, instead of the stop_list table"
    },
    "--lexicon": {
        "help": "text file of 'word freq' lines, or a published lexicon, instead of the lexicon table"
    },
    "--header": {"action": "store_true", "help": "skip the first record of each file"},
    "--unlabeled": {"action": "store_true", "help": "records have no label"},
    "--keep-stop-words": {
        "action": "store_true",
        "help": "count for a vocabulary, not for the log-odds model",
    },
    "--single-file": {"action": "store_true", "help": "write the answers as one file"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop once caught up"
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the same seed picks the same mails",
    },
    "--share": {
        "type": float,
        "default": TRAIN_FRACTION,
        "help": "share of the mail that goes to train",
    },
    "--fraction": {
        "type": float,
        "default": SAMPLE_FRACTION,
        "help": "probability that a mail is kept",
    },
    "--hidden-share": {
        "type": float,
        "default": HELD_OUT_FRACTION,
        "help": "share of the longer lexicon words to hide",
    },
    "--step": {
        "type": float,
        "default": GradientDescentConfig.step,
        "help": "step size of the logistic regression",
    },
    "--min-count": {
        "type": int,
        "default": TrainingConfig.min_count,
        "help": "occurrences that admit a term",
    },
    "--sample-fraction": {
        "type": float,
        "default": 1.0,
        "help": "share of the train mail to learn from",
    },
    "--base-fraction": {
        "type": float,
        "default": 1.0,
        "help": "share of that sample for the stack's base models",
    },
    "--groups": {
        "type": int,
        "default": NUM_GROUPS,
        "help": "groups of train mail that each fit three classifiers",
    },
    "--candidates": {
        "nargs": "+",
        "choices": release.CANDIDATES,
        "default": release.CANDIDATES,
        "help": "to compare",
    },
}
_WORD_LIST_ARGS = ("--lexicon", "--stop-list")
_FEATURE_ARGS = ("--lexicon", "--min-count", "--sample-fraction", "--seed")
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="postsieve", description="Spam filtering for large mail collections."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENT_SPECS[arg_name])
    args = parser.parse_args(
        argv,
        Namespace(
            stop_list=None,
            lexicon=None,
            step=GradientDescentConfig.step,
            base_fraction=1.0,
        ),
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postsieve").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    handler(
        SparkSession.getActiveSession() or build_session(f"postsieve {args.command}"),
        args,
    )


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, arg_names
        return handler

    return decorator


def _build_corpus(spark: SparkSession, args: Namespace) -> Corpus:
    return Corpus(spark, args.tables, args.stop_list, args.lexicon)


def _build_loader(spark: SparkSession, args: Namespace) -> ingest.Loader:
    if not args.learn:
        return ingest.stage_files
    corpus = Corpus(spark, args.learn)
    return file_training.IncrementalTrainingLoader(corpus.lexicon, corpus.stop_list)


def _build_training_config(args: Namespace) -> TrainingConfig:
    return TrainingConfig(
        args.min_count,
        GradientDescentConfig(step=args.step),
        args.sample_fraction,
        args.base_fraction,
        args.seed,
    )


@_register_command("import-csv", "source", "table", "--header", "--unlabeled")
def _import_csv(spark, args):
    """Convert text,label CSV into a mail table and write the rejected records alongside it."""
    ingest.import_csv(spark, args.source, args.table, args.header, not args.unlabeled)


@_register_command("ingest", "landing", "output", "--learn")
def _ingest(spark, args):
    """Incrementally load new CSV exports from the landing folder."""
    ingest.ingest_folder(spark, args.landing, args.output, _build_loader(spark, args))


@_register_command("ingest-manifests", "landing", "manifests", "output", "--learn")
def _ingest_manifests(spark, args):
    """Load new CSV exports referenced by manifests, without listing the landing folder."""
    ingest.ingest_manifest(
        spark, args.landing, args.manifests, args.output, _build_loader(spark, args)
    )


@_register_command("split", "table", "output", "--share", "--seed")
def _split(spark, args):
    """Randomly split a labeled table into train and dev CSV files."""
    split.split_collection(spark, args.table, args.output, args.share, args.seed)


@_register_command("split-csv", "source", "output", "--header", "--share", "--seed")
def _split_csv(spark, args):
    """Randomly split text,label CSV into shuffled train and dev CSV files."""
    split.split_csv(spark, args.source, args.output, args.header, args.share, args.seed)


@_register_command("sample", "table", "output", "--fraction", "--seed")
def _sample(spark, args):
    """Draw a reproducible random sample of a mail table."""
    split.sample_collection(
        spark.read.parquet(args.table), args.output, args.fraction, args.seed
    )


@_register_command("adapt-lexicon", "tables", "output", "--lexicon")
def _adapt_lexicon(spark, args):
    """Re-estimate the lexicon's word frequencies on the training set."""
    lexicon.adapt_lexicon(_build_corpus(spark, args), args.output)


@_register_command("extend-lexicon", "tables", "output", "--lexicon")
def _extend_lexicon(spark, args):
    """Add slang and names found in the training set to the lexicon."""
    lexicon.extend_lexicon(_build_corpus(spark, args), args.output)


@_register_command(
    "compare-segmenters", "tables", "output", "--lexicon", "--hidden-share", "--seed"
)
def _compare_segmenters(spark, args):
    """Hold out lexicon words and show how well unknown-word inference and word discovery recover them in the dev set."""
    lexicon.compare_segmenters(
        _build_corpus(spark, args), args.output, args.hidden_share, args.seed
    ).show()


@_register_command("featurize", "tables", "output", *_FEATURE_ARGS)
def _featurize(spark, args):
    """Write the vocabulary and the count and TF-IDF vectors of every mail."""
    features.featurize(
        _build_corpus(spark, args), args.output, _build_training_config(args)
    )


@_register_command("log-odds", "tables", "output", *_WORD_LIST_ARGS, "--single-file")
def _run_log_odds(spark, args):
    """Train and evaluate the log-odds classifier, and write test set predictions."""
    classifiers.run_log_odds(_build_corpus(spark, args), args.output, args.single_file)


@_register_command(
    "log-odds-new-words", "tables", "output", *_WORD_LIST_ARGS, "--single-file"
)
def _run_log_odds_new_words(spark, args):
    """Discover words missing from the lexicon, classify with them, and report accuracy with and without them."""
    classifiers.run_with_new_words(
        _build_corpus(spark, args), args.output, args.single_file
    )


@_register_command(
    "log-odds-unseen-words", "tables", "output", *_WORD_LIST_ARGS, "--single-file"
)
def _run_log_odds_unseen_words(spark, args):
    """Classify with per-mail inference of words that appear in neither the lexicon nor the training set."""
    classifiers.run_with_unseen_words(
        _build_corpus(spark, args), args.output, args.single_file
    )


@_register_command("backtest-retraining", "tables", "output", *_WORD_LIST_ARGS)
def _backtest_retraining(spark, args):
    """Replay the feed with a filter retrained every midnight and report daily errors."""
    backtest.backtest_daily_retraining(_build_corpus(spark, args), args.output)


@_register_command(
    "logistic", "tables", "output", *_FEATURE_ARGS, "--step", "--single-file"
)
def _run_logistic(spark, args):
    """Train logistic regression, report its accuracy and write test set predictions."""
    classifiers.run_logistic(
        _build_corpus(spark, args),
        args.output,
        _build_training_config(args),
        args.single_file,
    )


@_register_command(
    "stacked",
    "tables",
    "output",
    *_FEATURE_ARGS,
    "--step",
    "--base-fraction",
    "--single-file",
)
def _run_stacked(spark, args):
    """Train the stacked ensemble, report its accuracy and write test set predictions."""
    classifiers.run_stacked(
        _build_corpus(spark, args),
        args.output,
        _build_training_config(args),
        args.single_file,
    )


@_register_command("stack-with-rules", "tables", "output", "--lexicon")
def _stack_with_rules(spark, args):
    """Train a stacked ensemble on the text models and both rules, and report its dev accuracy."""
    stacks.run_stack_with_rules(_build_corpus(spark, args), args.output)


@_register_command("stack-out-of-fold", "tables", "output", "--lexicon")
def _stack_out_of_fold(spark, args):
    """Train a stacked ensemble on the text models' out-of-fold margins, and report its dev accuracy."""
    stacks.run_out_of_fold_stack(_build_corpus(spark, args), args.output)


@_register_command("stack-margins", "tables", "output", "--lexicon")
def _stack_margins(spark, args):
    """Train a stacked ensemble on the margins of five text models, and report its dev accuracy."""
    stacks.run_margin_stack(_build_corpus(spark, args), args.output)


@_register_command(
    "stack-many", "tables", "output", *_WORD_LIST_ARGS, "--groups", "--single-file"
)
def _stack_many(spark, args):
    """Stack three classifiers per group of training mail, report each accuracy and write test set predictions."""
    classifiers.run_committee(
        _build_corpus(spark, args), args.output, args.groups, args.single_file
    )


@_register_command(
    "release", "tables", "output", *_WORD_LIST_ARGS, "--candidates", "--single-file"
)
def _release(spark, args):
    """Refit the best classifier on the dev set, save it as a pyspark.ml model and write test set predictions."""
    release.release_best(
        _build_corpus(spark, args), args.output, args.candidates, args.single_file
    )


@_register_command(
    "release-cascade", "tables", "output", *_WORD_LIST_ARGS, "--single-file"
)
def _release_cascade(spark, args):
    """Save both rules and the log-odds classifier as one pyspark.ml model, and write test set predictions."""
    release.release_cascade(_build_corpus(spark, args), args.output, args.single_file)


@_register_command("roll-back", "model", "version")
def _roll_back(spark, args):
    """Roll back to an earlier model release."""
    release.roll_back(spark, args.model, args.version)


@_register_command("score-released", "table", "model", "output", "--single-file")
def _score_released(spark, args):
    """Classify a mail table with a released model. No other tables are required."""
    mails = spark.read.schema(SCHEMAS["test_mail"]).parquet(args.table)
    release.score_with_released(mails, args.model, args.output, args.single_file)


@_register_command("contact-rule", "table", "output")
def _evaluate_contact_rule(spark, args):
    """Show the strict contact rule's precision on a labeled table and write its false positives."""
    rules.evaluate_contact_rule(
        read_labeled_mail(spark, args.table), args.output
    ).show()


@_register_command("blocklist", "table", "output")
def _build_blocklist(spark, args):
    """Build a compact blocklist from the spam relays in a labeled table."""
    rules.publish_blocklist(read_labeled_mail(spark, args.table), args.output)


@_register_command("classify-files", "landing", "tables", "output", *_WORD_LIST_ARGS)
def _classify_files(spark, args):
    """Ingest landed exports, train on the labeled ones and classify the rest. Resumes if interrupted."""
    corpus = _build_corpus(spark, args)
    mail_files.classify_landed_files(
        spark,
        args.landing,
        args.output,
        build_han_segmenter(corpus.lexicon, corpus.stop_list),
    )


@_register_command("fit-logistic", "tables", "output", "--lexicon", "--step")
def _fit_logistic(spark, args):
    """Fit the logistic regression weights. Resumes from a checkpoint if interrupted."""
    training.fit_logistic_with_checkpoints(
        _build_corpus(spark, args), args.output, GradientDescentConfig(step=args.step)
    )


@_register_command(
    "train", "tables", "model", *_FEATURE_ARGS, "--step", "--base-fraction"
)
def _train(spark, args):
    """Train and save the stacked ensemble."""
    training.train_stacked_model(
        _build_corpus(spark, args), args.model, _build_training_config(args)
    )


@_register_command("score", "table", "model", "output", "--single-file")
def _score(spark, args):
    """Classify a mail table with a saved ensemble. No training data is required."""
    mails = spark.read.schema(SCHEMAS["test_mail"]).parquet(args.table)
    training.score_with_saved_model(mails, args.model, args.output, args.single_file)


@_register_command(
    "add-counts",
    "table",
    "collection",
    "tables",
    "output",
    *_WORD_LIST_ARGS,
    "--keep-stop-words",
)
def _add_counts(spark, args):
    """Add a labeled collection to the stored term counts."""
    corpus = _build_corpus(spark, args)
    segmenter = build_han_segmenter(
        corpus.lexicon, None if args.keep_stop_words else corpus.stop_list
    )
    mails = read_labeled_mail(spark, args.table)
    updates.add_to_term_stats(
        Store(spark, args.output), args.collection, mails, segmenter
    )


@_register_command("add-reputation", "table", "collection", "output")
def _add_reputation(spark, args):
    """Upsert a newer labeled collection into the stored relay reputation table."""
    updates.upsert_reputation(
        Store(spark, args.output), args.collection, read_labeled_mail(spark, args.table)
    )


@_register_command("score-by-reputation", "table", "model", "output")
def _score_by_reputation(spark, args):
    """Label a mail table by the relay reputation that add-reputation or --learn keeps."""
    rules.score_by_reputation(
        spark.read.schema(SCHEMAS["test_mail"]).parquet(args.table),
        args.model,
        args.output,
    )


@_register_command("add-reports", "tables", "output")
def _add_reports(spark, args):
    """Upsert user reports into a stored labeled mail table."""
    corpus = _build_corpus(spark, args)
    report_labels.apply_reports(
        Store(spark, args.output),
        corpus.table("user_reports"),
        corpus.table("mail_feed"),
    )


@_register_command("add-reach", "tables", "output")
def _add_reach(spark, args):
    """Merge the feed into the stored daily sketches of each relay's reach."""
    updates.add_reach_sketches(
        Store(spark, args.output), _build_corpus(spark, args).table("mail_feed")
    )


@_register_command("train-live", "tables", "model", *_WORD_LIST_ARGS)
def _train_live(spark, args):
    """Save the log-odds model and relay reputation that the streaming jobs use to score live mail."""
    training.train_live_filter(_build_corpus(spark, args), args.model)


@_register_command("stream-files", "landing", "output", "--every", "--learn")
def _stream_files(spark, args):
    """Append each incoming CSV export to the mail tables."""
    loader = _build_loader(spark, args)
    files.start_file_ingest(
        spark, args.landing, args.output, args.every, loader=loader
    ).awaitTermination()


@_register_command(
    "stream-manifests", "landing", "manifests", "output", "--every", "--learn"
)
def _stream_manifests(spark, args):
    """Append the CSV exports listed in each incoming manifest to the mail tables."""
    loader = _build_loader(spark, args)
    files.start_manifest_ingest(
        spark, args.landing, args.manifests, args.output, args.every, loader
    ).awaitTermination()


@_register_command("stream-verdicts", "tables", "model", "output", "--every")
def _stream_verdicts(spark, args):
    """Score each live message and apply both rules to it."""
    feed = _build_corpus(spark, args).stream("mail_feed")
    live_filter.start_scoring(
        feed, args.model, args.output, args.every
    ).awaitTermination()


@_register_command("stream-released", "tables", "model", "output", "--every")
def _stream_released(spark, args):
    """Classify each live message with the latest release, loading new releases without a restart."""
    feed = _build_corpus(spark, args).stream("mail_feed")
    serving.start_serving(feed, args.model, args.output, args.every).awaitTermination()


@_register_command("compare-releases", "tables", "output")
def _compare_releases(spark, args):
    """Show how often user reports contradict the predictions that stream-released wrote to `output`."""
    predictions = Store(spark, args.output).read("messages")
    reports = _build_corpus(spark, args).table("user_reports")
    serving.compute_accuracy_by_release(predictions, reports).orderBy(
        "release", "decided_by", ascending=False
    ).show()


@_register_command("stream-hourly", "tables", "model", "output", "--every")
def _stream_hourly(spark, args):
    """Maintain hourly counts of traffic and rule hits."""
    feed = _build_corpus(spark, args).stream("mail_feed")
    reputation_lookup = build_reputation_lookup(
        Store(spark, args.model).read("reputation")
    )
    live_filter.start_hourly_counts(
        feed, reputation_lookup, args.output, args.every
    ).awaitTermination()


@_register_command("stream-bursts", "tables", "output", "--every")
def _stream_bursts(spark, args):
    """Detect and record sending bursts per relay."""
    bursts.start_burst_detection(
        _build_corpus(spark, args).stream("mail_feed"), args.output, args.every
    ).awaitTermination()


@_register_command("stream-reputation", "tables", "output", "--every")
def _stream_reputation(spark, args):
    """Continuously update relay reputation from user reports."""
    feedback.start_reputation_updates(
        *_build_corpus(spark, args).feed_and_reports(), args.output, args.every
    ).awaitTermination()


@_register_command("stream-training", "tables", "output", *_WORD_LIST_ARGS, "--every")
def _stream_training(spark, args):
    """Train the log-odds model online from user reports."""
    corpus = _build_corpus(spark, args)
    segmenter = build_han_segmenter(corpus.lexicon, corpus.stop_list)
    feedback.start_online_training(
        *corpus.feed_and_reports(), segmenter, args.output, args.every
    ).awaitTermination()


@_register_command("stream-accuracy", "tables", "model", "output", "--every")
def _stream_accuracy(spark, args):
    """Track the live filter's daily accuracy against user reports."""
    streams = _build_corpus(spark, args).feed_and_reports()
    text_filter = load_text_filter(Store(spark, args.model))
    accuracy.start_daily_accuracy(
        *streams, text_filter, args.output, args.every
    ).awaitTermination()


@_register_command("query", "name", "tables", "output")
def _run_query(spark, args):
    """Run a predefined query and publish its result under the function's name."""
    module_name, _, function_name = args.name.partition(".")
    store = Store(spark, args.output)
    store.put(
        function_name,
        getattr(import_module(f"postsieve.plans.{module_name}"), function_name)(
            spark, args.tables
        ),
    )
    store.commit()
