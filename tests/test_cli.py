"""Smoke tests that check each CLI command not covered elsewhere writes its output table."""

import pytest

from postsieve.cli import main
from postsieve.jobs.ingest import build_landing_path
from postsieve.sources.store import Store

OUTPUT_TABLE_BY_COMMAND = {
    "ingest {landing}": "labeled_mail",
    "stream-files {landing}": "unlabeled_mail",
    "classify-files {landing} {tables}": "predictions",
    "split {tables}/raw_mail.parquet --share 0.5 --seed 1": "quarantine",
    "sample {tables}/raw_mail.parquet --fraction 0.5": "sample",
    "logistic {tables} --step 0.0001 --min-count 1": "predictions",
    "stacked {tables} --step 0.0001 --sample-fraction 0.8 --base-fraction 0.5": "predictions",
    "fit-logistic {tables} --step 0.0001": "weights",
    "stack-with-rules {tables}": "predictions",
    "stack-out-of-fold {tables}": "predictions",
    "stack-many {tables} --groups 2": "predictions",
    "log-odds-unseen-words {tables}": "predictions",
    "contact-rule {tables}/dev_mail.parquet": "false_alarms",
    "blocklist {tables}/train_mail.parquet": "blocklist",
    "add-reports {tables}": "texts",
    "add-reach {tables}": "reach",
    "stream-verdicts {tables} {model}": "messages",
    "stream-hourly {tables} {model}": "hourly",
    "stream-bursts {tables}": "bursts",
    "stream-reputation {tables}": "reputation",
    "stream-training {tables}": "term_counts",
    "stream-accuracy {tables} {model}": "daily",
}


@pytest.fixture(scope="module")
def folders(spark, odd_tables, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    landing_dir = tmp_path_factory.mktemp("landing")
    main(["train-live", odd_tables, str(model_dir)])
    for file_id, has_labels in enumerate((True, False)):
        export_path = landing_dir / build_landing_path(
            file_id, has_labels, has_header=False
        )
        export_path.parent.mkdir(parents=True)
        export_path.write_text("发票,1\n会议,0", "utf-8")
    return {"tables": odd_tables, "model": model_dir, "landing": landing_dir}


@pytest.mark.parametrize(
    "command", OUTPUT_TABLE_BY_COMMAND, ids=lambda command: command.split()[0]
)
def test_command_writes_output_table(spark, tmp_path, folders, command):
    main([*(arg.format(**folders) for arg in command.split()), str(tmp_path)])
    assert (
        not Store(spark, str(tmp_path)).read(OUTPUT_TABLE_BY_COMMAND[command]).isEmpty()
    )
