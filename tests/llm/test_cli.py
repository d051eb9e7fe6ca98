"""Test that each CLI command forwards its options. The token in the first document is a dummy value."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postsieve.llm.cli import main
from postsieve.llm.queries import BYTE_TOKENIZER
from postsieve.llm.shards import TrainingShards

INPUT_TABLE = {
    **dict.fromkeys(
        ("doc_id", "page_id", "vec_id", "item_id", "conv_id", "turn"), [1, 2]
    ),
    "role": ["user", "user"],
    "text": ["a b c d e token=madeupmadeup", "a b c d e"],
    "source": ["web", "books"],
    "url": ["u", "v"],
    "html": ["<article><p>a b c d e token=madeupmadeup</p></article>", None],
    "embedding": [[1.0, 0.0], [1.0, 1.0]],
    "label": [0, 0],
    "quality": [0, 0],
    "ids": [[64], [65, 66]],
}
EXPECTED_BY_COMMAND = {
    "extract --examples {table}": ("n_chars", [0, 28]),
    "filter --labels {table}": ("doc_id", []),
    "fingerprint": ("doc_id", [1, 2]),
    "match-fingerprints --similarity 0.9": ("component_id", [1, 1]),
    "drop-near-duplicates --similarity 0.5": ("doc_id", [1]),
    "cut-repeats --window 4": ("n_removed", [0, 5]),
    "match-embeddings --cosine 0.7": ("n_links", [1, 1]),
    "redact": ("text", ["a b c d e", "a b c d e token=[SECRET]"]),
    "mix --weights books=1 --budget 2 --max-epochs 3 --quality quality": (
        "doc_id",
        [2, 2, 2],
    ),
    "encode --tokenizer {tokenizer}": ("doc_id", [1, 2]),
    "decode --tokenizer {tokenizer}": ("text", ["a", "bc"]),
    "pack --tokenizer {tokenizer} --sequence-length 10": ("n_tokens", [8, 10]),
    "pack --tokenizer {tokenizer} --sequence-length 3 --padded": (
        "position_ids",
        [[0, 1, 2]] * 6,
    ),
    "search --items {table} --top 1": ("doc_id", [1, 2]),
    "prefix-trie": ("n_convs", [1, 1, 2]),
}


@pytest.fixture
def run(spark, tmp_path, tokenizer_folder):
    paths = {
        "table": str(tmp_path / "in.parquet"),
        "tokenizer": f"{tokenizer_folder}/{BYTE_TOKENIZER}",
    }
    pq.write_table(pa.table(INPUT_TABLE), paths["table"])

    def run_command(command):
        name, *options = (arg.format(**paths) for arg in command.split())
        main([name, paths["table"], str(tmp_path / "out"), *options])
        return str(tmp_path / "out")

    return run_command


@pytest.mark.parametrize(
    "command", EXPECTED_BY_COMMAND, ids=lambda command: command.split()[0]
)
def test_command_writes_expected_output(run, command):
    column, expected = EXPECTED_BY_COMMAND[command]
    assert sorted(pq.read_table(run(command))[column].to_pylist()) == expected


def test_shards_command_writes_expected_layout(spark, run):
    command = "shards --tokenizer {tokenizer} --key k --sequence-length 4 --sequences-per-shard 2"
    layout = TrainingShards.open(spark, run(command)).layout
    assert (layout.key, layout.stride, layout.n_shards) == ("k", 8, 3)
