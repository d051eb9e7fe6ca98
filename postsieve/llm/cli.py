"""Command-line interface. Run as `python -m postsieve.llm <command> <input> <output>` or through spark-submit.

The input is a Parquet table. The output is a new Parquet table or, for `shards`, a new directory of token shards.
"""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.bpe import BpeTokenizer
from postsieve.llm.conversations import prefix_trie
from postsieve.llm.embeddings import find_near_duplicate_vectors
from postsieve.llm.extraction import generate_synthetic_examples, fit_extractor
from postsieve.llm.fingerprints import SpotSigs
from postsieve.llm.kernels.word_vectors import WORD_SLOTS
from postsieve.llm.mixing import MixConfig, mix_documents
from postsieve.llm.ngram_join import drop_near_duplicates
from postsieve.llm.packing import (
    split_into_pieces,
    build_model_inputs,
    pack_pieces,
    assemble_sequences,
)
from postsieve.llm.quality import fit_quality_model
from postsieve.llm.search import search
from postsieve.llm.secrets import redact_secrets
from postsieve.llm.shards import write_training_shards
from postsieve.llm.substrings import remove_repeated_passages
from postsieve.session import build_session

Command = Callable[[DataFrame, Namespace], DataFrame | None]

_OPTION_SPECS = {
    "--examples": {
        "help": "Parquet table of html and its main text, to learn from besides the built-in layouts"
    },
    "--labels": {
        "required": True,
        "help": "Parquet table of doc_id and quality (0 or 1)",
    },
    "--word-slots": {
        "type": int,
        "default": WORD_SLOTS,
        "help": "vectors that the words share; a power of two",
    },
    "--window": {
        "type": int,
        "default": 20,
        "help": "words in the shortest passage that counts as repeated",
    },
    "--similarity": {
        "type": float,
        "default": 0.75,
        "help": "least Jaccard similarity of near duplicates",
    },
    "--cosine": {
        "type": float,
        "default": 0.93,
        "help": "least cosine of near duplicates",
    },
    "--weights": {
        "required": True,
        "nargs": "+",
        "metavar": "SOURCE=WEIGHT",
        "help": "other sources are left out",
    },
    "--budget": {
        "type": float,
        "default": MixConfig.budget,
        "help": "size of the mix as a multiple of the corpus",
    },
    "--max-epochs": {
        "type": int,
        "default": MixConfig.max_epochs,
        "help": "most copies of one document",
    },
    "--quality": {
        "help": "column whose higher values make a document likelier to be drawn"
    },
    "--tokenizer": {
        "required": True,
        "help": "path of a byte-level BPE tokenizer's JSON file",
    },
    "--key": {"default": "0", "help": "the same key gives the same training order"},
    "--sequence-length": {
        "type": int,
        "default": 2048,
        "help": "tokens per training sequence",
    },
    "--sequences-per-shard": {
        "type": int,
        "default": 4096,
        "help": "sequences per file",
    },
    "--end-token": {
        "default": "<|endoftext|>",
        "help": "the special token that follows every document",
    },
    "--padded": {
        "action": "store_true",
        "help": "write input, segment and position ids, padded with the end token",
    },
    "--items": {
        "required": True,
        "help": "Parquet table of item_id and text to search for",
    },
    "--top": {"type": int, "default": 10, "help": "documents to list per item"},
}
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="postsieve.llm",
        description="Prepare text corpora for training language models.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument(
            "output", help="where the result goes; it must not exist yet"
        )
        for option in options:
            subparser.add_argument(option, **_OPTION_SPECS[option])
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(
        f"postsieve.llm {args.command}"
    )
    handler, _ = _COMMANDS[args.command]
    if (result := handler(spark.read.parquet(args.input), args)) is not None:
        result.write.parquet(args.output)


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _load_tokenizer(spark: SparkSession, path: str) -> BpeTokenizer:
    folder, name = os.path.split(os.path.abspath(path))
    return BpeTokenizer.load(spark, name, folder)


@_register_command("extract", "--examples")
def _extract(pages, args):
    """Extract the main text of web pages."""
    examples = generate_synthetic_examples(pages.sparkSession)
    if args.examples:
        examples = examples.union(
            pages.sparkSession.read.parquet(args.examples).select(examples.columns)
        )
    return fit_extractor(examples).extract(pages)


@_register_command("filter", "--labels", "--word-slots")
def _filter(docs, args):
    """Train the quality classifier and keep the documents that it accepts."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return fit_quality_model(docs, labels, word_slots=args.word_slots).keep_good(docs)


@_register_command("fingerprint")
def _fingerprint(docs, args):
    """Compute SpotSigs signatures for each document."""
    return SpotSigs().fingerprint(docs)


@_register_command("match-fingerprints", "--similarity")
def _match_fingerprints(docs, args):
    """Cluster near-duplicate documents by their SpotSigs signatures."""
    return SpotSigs().near_duplicates(docs, args.similarity)


@_register_command("drop-near-duplicates", "--similarity")
def _drop_near_duplicates(docs, args):
    """Deduplicate by five-word shingle similarity, keeping one document per cluster."""
    return drop_near_duplicates(docs, args.similarity)


@_register_command("cut-repeats", "--window")
def _remove_repeated_passages(docs, args):
    """Remove passages that already occur earlier in the corpus."""
    return remove_repeated_passages(docs, args.window)


@_register_command("match-embeddings", "--cosine")
def _match_embeddings(embeddings, args):
    """Cluster embeddings that share a label and have high cosine similarity."""
    return find_near_duplicate_vectors(embeddings, args.cosine)


@_register_command("redact")
def _redact(docs, args):
    """Replace keys, tokens and passwords with a placeholder."""
    return redact_secrets(docs)


@_register_command("mix", "--weights", "--budget", "--max-epochs", "--quality")
def _mix(docs, args):
    """Upsample or downsample documents to match the source weights."""
    weights = {
        source: float(weight)
        for source, weight in (pair.rsplit("=", 1) for pair in args.weights)
    }
    quality = F.col(args.quality) if args.quality else None
    return mix_documents(
        docs, MixConfig(weights, args.budget, args.max_epochs), quality
    )


@_register_command("encode", "--tokenizer")
def _encode(docs, args):
    """Encode texts as token ids."""
    return _load_tokenizer(docs.sparkSession, args.tokenizer).encode(docs)


@_register_command("decode", "--tokenizer")
def _decode(encoded_df, args):
    """Decode token ids into texts."""
    return _load_tokenizer(encoded_df.sparkSession, args.tokenizer).decode(encoded_df)


@_register_command(
    "shards", "--tokenizer", "--key", "--sequence-length", "--sequences-per-shard"
)
def _write_shards(docs, args):
    """Write documents as binary token shards in training order."""
    tokenizer = _load_tokenizer(docs.sparkSession, args.tokenizer)
    write_training_shards(
        docs,
        tokenizer,
        args.output,
        args.key,
        args.sequence_length,
        args.sequences_per_shard,
    )


@_register_command(
    "pack", "--tokenizer", "--sequence-length", "--end-token", "--padded"
)
def _pack(docs, args):
    """Pack documents into as few sequences as possible, splitting only those that exceed the sequence length."""
    tokenizer = _load_tokenizer(docs.sparkSession, args.tokenizer)
    eos_id = tokenizer.special_id(args.end_token)
    seq_len = args.sequence_length
    sequences = assemble_sequences(
        pack_pieces(split_into_pieces(docs, tokenizer, eos_id, seq_len), seq_len)
    )
    return build_model_inputs(sequences, eos_id, seq_len) if args.padded else sequences


@_register_command("search", "--items", "--top")
def _search(docs, args):
    """List the top-ranked documents for each item's query terms."""
    return search(docs, docs.sparkSession.read.parquet(args.items), args.top)


@_register_command("prefix-trie")
def _build_prefix_trie(conversations, args):
    """List distinct conversation prefixes, each with its last turn and the savings from sharing it."""
    return prefix_trie(conversations).with_texts(conversations)
