"""Tests for CSV ingestion and export. All files, including the malformed ones, are synthetic."""

import csv
import io
import os
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from postsieve.jobs import ingest, mail_files
from postsieve.jobs.ingest import (
    build_file_report,
    import_csv,
    ingest_folder,
    read_labeled_records,
    build_landing_path,
)
from postsieve.jobs.split import split_collection, split_csv
from postsieve.plans.shared import build_term_segmenter
from postsieve.session import session_setting
from postsieve.sources import csv_files
from postsieve.sources.csv_files import RecordTooLargeError, read_mail
from postsieve.sources.scratch import spill
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus
from postsieve.streaming.files import start_file_ingest
from tests import corpora
from tests.brute_force.basics import (
    LogOddsModel,
    Mail,
    InMemoryCorpus,
    parse_csv_records,
)
from tests.compare import assert_same_rows, collect_rows
from tests.meters import get_file_bytes_read

EDGE_CASE_FRAGMENTS = [
    "a",
    "发",
    " ",
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    "\t",
    "#",
    "\0",
    "\uffff",
    "\u2028",
    "😀",
]


def generate_edge_case_text(rng):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6)))


def generate_edge_case_csv(rng, num_records):
    lines = []
    for _ in range(num_records):
        fields = [
            generate_edge_case_text(rng),
            rng.choice(["0", "1", "0", "1", "", " 1", "1\n"]),
            "",
        ]
        fields = fields[: rng.choice([1, 2, 2, 2, 3])]
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        lines += [
            rng.choice(["\n", "\r\n", "\r", "\n\n"]),
            line.getvalue().removesuffix("\r\n"),
        ]
    return "".join(lines[rng.randrange(2) :]) + rng.choice(["", "\r\n"])


def write_landing_files(folder, files):
    for (file_id, has_labels, has_header), text in files.items():
        path = folder / build_landing_path(file_id, has_labels, has_header)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def expected_records(files, has_labels):
    matching_files = (
        (file_id, has_header, text)
        for (file_id, is_labeled, has_header), text in files.items()
        if is_labeled == has_labels
    )
    return [
        (file_id, *record)
        for file_id, has_header, text in matching_files
        for record in parse_csv_records(text, has_header, has_labels)
    ]


def read_output_lines(folder):
    return "".join(
        part.read_text() for part in sorted(Path(folder).glob("part-*"))
    ).splitlines()


@pytest.fixture
def exports():
    rng = random.Random(11)
    files = {
        (n, n % 2 == 0, n % 3 == 0): generate_edge_case_csv(
            rng, rng.choice([1, 5, 150])
        )
        for n in range(-2, 14)
    }
    return files | {
        (20, True, False): "",
        (21, False, True): "text\n",
        (22, False, False): '""\n \n\n5" disk\nx',
    }


@pytest.fixture(params=[1 << 27, 700], ids=["whole files", "many blocks"])
def block_bytes(request, configure, monkeypatch):
    """Read CSV input in blocks of the parametrized size, using small Arrow batches.

    The block size does not apply to the Parquet files derived from the CSV.
    """

    def spill_with_block_size(lines_df):
        with session_setting(
            lines_df.sparkSession, "spark.sql.files.maxPartitionBytes", request.param
        ):
            return spill(lines_df)

    monkeypatch.setattr(csv_files, "spill", spill_with_block_size)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)


def test_records_match_python_csv_reader(spark, tmp_path, exports, block_bytes):
    store = ingest_folder(
        spark,
        write_landing_files(tmp_path / "landed mail", exports),
        str(tmp_path / "out"),
    )
    assert_same_rows(read_labeled_records(store), expected_records(exports, True))
    unlabeled_rows = collect_rows(
        store.read("unlabeled_mail").orderBy("mail_id").drop("mail_id")
    )
    assert unlabeled_rows == sorted(
        record[:3] for record in expected_records(exports, False)
    )


def test_rerun_loads_only_new_files_and_isolates_bad_quoting_per_file(spark, tmp_path):
    landing = tmp_path / "in"
    output = str(tmp_path / "out")
    files = {(5, True, False): "a,1\nb,0", (4, True, False): '"open,1\nx,0'}
    initial_store = ingest_folder(spark, write_landing_files(landing, files), output)
    assert ingest_folder(spark, str(landing), output).version == initial_store.version
    store = ingest_folder(
        spark,
        write_landing_files(landing, {(10, True, False): "\ufeffa,1\nc,spam"}),
        output,
    )
    mail_df = store.read("labeled_mail").orderBy("mail_id").drop("mail_id")
    assert collect_rows(mail_df) == [(5, 1, "a", 1), (5, 2, "b", 0), (10, 1, "a", 1)]
    rejected_df = store.read("quarantine").select(
        "file_id", "status", "rejected_record"
    )
    assert_same_rows(
        rejected_df,
        [
            (4, "bad_quoting", '"open,1'),
            (4, "bad_quoting", "x,0"),
            (10, "bad_label", "c,spam"),
        ],
    )


def test_stray_quotes_are_literal_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    rng = random.Random(3)
    fuzzed_texts = [
        "".join(
            rng.choices(['"', '"', '""', ",", "\n", "\n", "\r\n", "a", ",1\n"], k=1500)
        )
        for _ in range(6)
    ]
    texts = [f'{text}\nclosed"\n' for text in fuzzed_texts] + [
        '5" disk,0\n' + '"two\nlines",1\n' * 300
    ]
    texts.append('"' + "one long field\n\n" * 300 + '",1\n' + '"\n' * 700)
    files = {(file_id, True, False): text for file_id, text in enumerate(texts)}
    store = ingest_folder(
        spark, write_landing_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_same_rows(read_labeled_records(store), expected_records(files, True))


def test_unterminated_quote_is_quarantined_per_line_without_affecting_other_records(
    spark, tmp_path, block_bytes
):
    unterminated_lines = ['"open,1', *(f"mail {n},0" * (n % 9 > 0) for n in range(400))]
    files = {
        (1, True, False): "\n".join(["before,1", *unterminated_lines]),
        (2, False, False): "\n".join([*unterminated_lines, 'closed at last"', "after"]),
        (3, True, False): "clean,0\n" * 200,
    }
    store = ingest_folder(
        spark, write_landing_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_same_rows(
        build_file_report(store).filter("file_id != 2"),
        [(1, 1, 0, 0, 1, 6), (3, 0, 200, 0, 0, 1000)],
    )
    assert_same_rows(
        store.read("unlabeled_mail").drop("mail_id"),
        [record[:3] for record in expected_records(files, False)],
    )
    quarantined_df = (
        store.read("quarantine")
        .filter("status = 'bad_quoting'")
        .orderBy("file_id", "broken_line")
    )
    assert [
        row.rejected_record for row in quarantined_df.collect()
    ] == unterminated_lines


def test_classifies_multi_megabyte_record(spark, tmp_path, odd_tables):
    large_record = '"发票\n' + ("x" * 999 + "\n") * 70_000 + '"'
    files = {
        (1, True, False): "发票,1\n会议,0",
        (2, False, False): f"会议\n{large_record}\n会议\n发票",
    }
    segmenter = build_term_segmenter(Corpus(spark, odd_tables))
    output = str(tmp_path / "out")
    mail_files.classify_landed_files(
        spark, write_landing_files(tmp_path / "in", files), output, segmenter
    )
    store = Store(spark, output)
    assert read_output_lines(Path(*store.locations("answers"), "file_id=2")) == [
        "0",
        "1",
        "0",
        "1",
    ]
    assert_same_rows(
        build_file_report(store),
        [(1, 1, 1, 0, 0, 4), (2, 0, 0, 4, 0, len(large_record) + 4)],
    )


def test_oversized_record_rejects_entire_file(spark, tmp_path, configure, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGEST_RECORD_BYTES", 20_000)
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    files = {
        (1, False, False): 'before\n"' + "line\n" * 6000 + '"\nafter',
        (2, False, False): "sound",
    }
    job_args = spark, write_landing_files(tmp_path / "in", files), str(tmp_path / "out")
    with pytest.raises(RecordTooLargeError, match=r"no_header/1\.csv$"):
        ingest_folder(*job_args)
    store = ingest_folder(*job_args)
    assert_same_rows(build_file_report(store), [(2, 0, 0, 1, 0, 5)])
    assert_same_rows(
        store.read("misplaced"), [("/unlabeled/no_header/1.csv", "record_too_large")]
    )


def test_preserves_file_order_across_multiple_scans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "FILES_PER_SCAN", 2)
    files = {
        (file_id, False, False): f"mail {file_id}"
        for file_id in (-5, 9, 10, 2**40, 2**62)
    }
    store = ingest_folder(
        spark, write_landing_files(tmp_path / "100% mail", files), str(tmp_path / "out")
    )
    assert [
        row.text for row in store.read("unlabeled_mail").orderBy("mail_id").collect()
    ] == list(files.values())


@pytest.mark.parametrize("is_stream", [False, True], ids=["folder", "stream"])
def test_incremental_load_reads_only_new_files_regardless_of_mtime(
    spark, tmp_path, monkeypatch, is_stream
):
    landing = tmp_path / "in"
    output = str(tmp_path / "out")
    scanned_locations = []

    def ingest_and_measure_bytes(files):
        write_landing_files(landing, files)
        os.utime(landing / build_landing_path(*min(files)), (1e9, 1e9))
        bytes_before = get_file_bytes_read(spark)
        job_args = (spark, str(landing), output)
        if is_stream:
            start_file_ingest(*job_args).awaitTermination()
        else:
            ingest_folder(*job_args)
        return get_file_bytes_read(spark) - bytes_before

    assert (
        ingest_and_measure_bytes(
            {
                (file_id, False, False): "an earlier mail\n" * 50_000
                for file_id in range(4)
            }
        )
        > 3_200_000
    )
    original_read = Store.read

    def read_and_track_locations(store, name, partitions=None):
        scanned_locations.extend(
            store.locations(name, partitions) if name == "files" else []
        )
        return original_read(store, name, partitions)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "read", read_and_track_locations)
        assert (
            ingest_and_measure_bytes(
                {
                    (10**6, False, False): "kept its old time",
                    (10**6 + 1, False, False): "new",
                }
            )
            < 100_000
        )
    assert Store(spark, output).read("unlabeled_mail").count() == 200_002
    # Only a full-folder load needs to look up previously ingested files.
    assert len(scanned_locations) == (0 if is_stream else 1)


def test_ingest_does_not_require_broadcasting_file_or_block_metadata(
    spark, tmp_path, as_if_large
):
    files = {
        (file_id, True, False): generate_edge_case_csv(random.Random(file_id), 20)
        for file_id in range(3)
    }
    store = ingest_folder(
        spark, write_landing_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_same_rows(read_labeled_records(store), expected_records(files, True))


def test_landing_path_is_not_treated_as_glob(spark, tmp_path):
    landing = write_landing_files(tmp_path / "in [a]", {(1, False, False): "meant"})
    write_landing_files(tmp_path / "in a", {(2, False, False): "matches the pattern"})
    ingest_folder(spark, landing, str(tmp_path / "batch"))
    start_file_ingest(spark, landing, str(tmp_path / "stream")).awaitTermination()
    for output in ("batch", "stream"):
        assert_same_rows(
            Store(spark, tmp_path / output).read("unlabeled_mail").select("text"),
            [("meant",)],
        )


def test_misplaced_files_are_recorded_once(spark, tmp_path):
    landing = tmp_path / "in"
    output = str(tmp_path / "out")
    ingest_folder(
        spark, write_landing_files(landing, {(1, False, False): "first"}), output
    )
    write_landing_files(
        landing,
        {
            (1, True, False): "taken,1",
            (2, True, False): "second,0",
            (2, False, False): "taken",
        },
    )
    (landing / "export.csv").write_text("a,1")
    store = ingest_folder(spark, str(landing), output)
    assert_same_rows(build_file_report(store), [(1, 0, 0, 1, 0, 5), (2, 0, 1, 0, 0, 6)])
    misplaced_files = {
        (row.name.rpartition("/in/")[2], row.status)
        for row in store.read("misplaced").collect()
    }
    duplicate_id_files = {
        (name, "repeated_id")
        for name in ("/labeled/no_header/1.csv", "/unlabeled/no_header/2.csv")
    }
    assert misplaced_files == {("export.csv", "bad_name"), *duplicate_id_files}
    assert ingest_folder(spark, str(landing), output).version == store.version


def test_import_csv_writes_complete_rejected_records(spark, tmp_path):
    (tmp_path / "mail.csv").write_text('a,1\nb,c,1\n"d\r\ne",spam\n')
    assert (
        import_csv(
            spark,
            str(tmp_path / "mail.csv"),
            str(tmp_path / "train_mail.parquet"),
            False,
            True,
        )
        == 2
    )
    imported_df, rejected_df = (
        spark.read.parquet(str(tmp_path / f"train_mail{suffix}.parquet"))
        for suffix in ("", "_rejected")
    )
    assert_same_rows(imported_df.select("text", "label"), [("a", "1"), ("d\ne", None)])
    assert_same_rows(
        rejected_df["status", "rejected_record"],
        [("bad_fields", "b,c,1"), ("bad_label", '"d\ne",spam')],
    )


def test_read_mail_orders_files_by_name(spark, tmp_path):
    for name, text in {
        "b.csv": "text,label\nthird,1",
        "a.csv": "text,label\nfirst,0\nsecond,2",
    }.items():
        (tmp_path / name).write_text(text)
    mail_df = read_mail(spark, str(tmp_path), has_header=True, has_labels=True).orderBy(
        "mail_id"
    )
    assert collect_rows(mail_df.select("text", "label")) == [
        ("first", 0),
        ("second", None),
        ("third", 1),
    ]


def test_stream_ingests_files_exactly_once_across_restarts(
    spark, tmp_path, configure, exports
):
    configure("spark.sql.streaming.fileSource.log.compactInterval", 3)
    landing = tmp_path / "in"
    output = str(tmp_path / "out")
    empty_file_key = (20, True, False)
    write_landing_files(
        landing, {key: text for key, text in exports.items() if key[0] % 4 == 1}
    )
    (landing / f"{build_landing_path(99, False, False)}.tmp").write_text(
        "an upload in progress"
    )
    start_file_ingest(spark, str(landing), output, files_per_batch=3).awaitTermination()
    assert Store(spark, output).version == 2

    later_files = {
        key: text
        for key, text in exports.items()
        if key[0] % 4 != 1 and key != empty_file_key
    }
    write_landing_files(landing, later_files)
    os.utime(landing / build_landing_path(*next(iter(later_files))), (1e9, 1e9))
    query = start_file_ingest(spark, str(landing), output, every="1 second")
    try:
        query.processAllAvailable()
        write_landing_files(landing, {empty_file_key: ""})
        query.processAllAvailable()
    finally:
        query.stop()
    store = Store(spark, output)

    def build_expected_report_row(key):
        records = list(
            parse_csv_records(exports[key], has_header=key[2], has_labels=key[1])
        )
        accepted = [
            (text, label) for _, text, label, status in records if status == "ok"
        ]
        label_counts = [
            [label for _, label in accepted].count(label_value)
            for label_value in (1, 0, None)
        ]
        return (
            key[0],
            *label_counts,
            len(records) - len(accepted),
            sum(len(text) for text, _ in accepted),
        )

    assert_same_rows(build_file_report(store), map(build_expected_report_row, exports))


def test_classification_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, odd_tables
):
    files = {
        (1, True, True): "text,label\n发票优惠的,1\n发票,1\n会议报告,0\n会议,x",
        (2, False, False): '会议\n""\n发票,ignored\n报告',
        (3, False, True): "text\n优惠",
        (4, False, False): "",
    }
    job_args = (
        spark,
        write_landing_files(tmp_path / "in", files),
        str(tmp_path / "out"),
        build_term_segmenter(Corpus(spark, odd_tables)),
    )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(mail_files, "load_term_stats", raise_interrupted)
        mail_files.classify_landed_files(*job_args)
    monkeypatch.setattr(mail_files, "count_terms", raise_interrupted)
    predictions_df = mail_files.classify_landed_files(*job_args)

    def extract_terms(text):
        return Mail({"text": text}, InMemoryCorpus(odd_tables)).terms

    model = LogOddsModel(
        (extract_terms(text), label)
        for _, _, text, label, status in expected_records(files, True)
        if status == "ok"
    )
    assert_same_rows(
        predictions_df,
        [
            (*row[:2], *model.judge(extract_terms(row[2])))
            for row in expected_records(files, False)
        ],
    )
    (answers_path,) = Store(spark, job_args[2]).locations("answers")
    assert [
        read_output_lines(f"{answers_path}/file_id={file_id}") for file_id in (2, 3, 4)
    ] == [["0", "1", "1", "0"], ["1"], []]
    assert sorted(folder.name for folder in Path(answers_path).glob("file_id=*")) == [
        "file_id=2",
        "file_id=3",
        "file_id=4",
    ]


def test_split_output_preserves_special_characters(spark, tmp_path):
    rng = random.Random(5)
    mails = [
        (
            n,
            None,
            rng.choice([None, *[generate_edge_case_text(rng)] * 9]),
            rng.choice("0011x"),
        )
        for n in range(400)
    ]
    corpora.write_table(tmp_path / "raw.parquet", "raw_mail", mails)
    assigned_rows = split_collection(
        spark, str(tmp_path / "raw.parquet"), str(tmp_path / "out")
    ).collect()
    valid_rows = [
        (n, text or "", int(label)) for n, _, text, label in mails if label != "x"
    ]
    assert (
        sorted((row.mail_id, row.text, row.label) for row in assigned_rows)
        == valid_rows
    )

    store = Store(spark, str(tmp_path / "out"))
    assert_same_rows(
        store.read("quarantine"), [mail for mail in mails if mail[3] == "x"]
    )
    for split in ("train", "dev"):
        part_files = Path(*store.locations("splits")).glob(f"split={split}/part-*")
        written_csv = b"".join(part.read_bytes() for part in part_files).decode()
        expected = sorted(
            [row.text, str(row.label)] for row in assigned_rows if row.split == split
        )
        assert sorted(csv.reader(io.StringIO(written_csv, newline=""))) == expected


def test_split_csv_writes_exact_split_sizes_in_shuffled_order(spark, tmp_path):
    rng = random.Random(8)
    output = str(tmp_path / "out")
    files = {
        (n, True, True): "text,label\n" + generate_edge_case_csv(rng, 150)
        for n in range(3)
    }
    files[3, True, True] = (
        "text,label\n"
        + "".join(f"{n:03},1\n" for n in range(200))
        + '"a,\r\nb",1,extra'
    )
    landing = write_landing_files(tmp_path / "in", files)
    expected = expected_records(files, True)
    split_csv(spark, landing, output, has_header=True, seed=1)
    actual = (
        split_csv(spark, landing, output, has_header=True).orderBy("mail_id").collect()
    )
    assert [(row.record_no, row.text, row.label, row.status) for row in actual] == [
        record[1:] for record in expected
    ]
    assert actual[-1].rejected_record == '"a,\nb",1,extra'
    assert all((row.split == "rejected") == (row.status != "ok") for row in actual)

    store = Store(spark, output)
    num_valid = sum(record[-1] == "ok" for record in expected)
    assert store.facts == {
        "share": 0.8,
        "seed": 42,
        "rejected": len(expected) - num_valid,
    }
    for split, size in (
        ("train", num_valid * 4 // 5),
        ("dev", num_valid - num_valid * 4 // 5),
    ):
        part_files = sorted(
            Path(*store.locations("splits")).glob(f"split={split}/part-*")
        )
        written_rows = list(
            csv.reader(
                io.StringIO(
                    b"".join(part.read_bytes() for part in part_files).decode(),
                    newline="",
                )
            )
        )
        assert sorted(written_rows) == sorted(
            [row.text, str(row.label)] for row in actual if row.split == split
        )
        numbers = [text for text, _ in written_rows if text.isdigit()]
        assert (
            len(written_rows) == size
            and 0.3 < sum(map(str.__lt__, numbers, numbers[1:])) / len(numbers) < 0.7
        )


@pytest.mark.parametrize("split", [split_collection, split_csv])
def test_split_raises_on_missing_input(spark, tmp_path, split):
    with pytest.raises(AnalysisException):
        split(spark, str(tmp_path / "missing"), str(tmp_path / "out"))


def test_empty_landing_folder_produces_empty_tables(spark, tmp_path):
    store = ingest_folder(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        store.version == 1
        and read_labeled_records(store).collect()
        == build_file_report(store).collect()
        == []
    )
