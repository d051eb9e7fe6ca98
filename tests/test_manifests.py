"""Tests for manifest-based ingestion. All files and invalid paths are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from postsieve.cli import main
from postsieve.jobs.ingest import (
    build_file_report,
    ingest_folder,
    ingest_manifest,
    read_labeled_records,
    build_landing_path,
)
from postsieve.sources import folders
from postsieve.sources.store import Store
from tests.compare import assert_same_rows
from tests.meters import get_file_bytes_read
from tests.test_csv_files import (
    generate_edge_case_csv,
    write_landing_files,
    expected_records,
)


def write_manifest(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\r\n".join(lines), "utf-8")
    return str(folder)


def test_ingests_only_listed_files_exactly_once(spark, tmp_path, monkeypatch):
    listed_files = {
        (n, True, n == 1): generate_edge_case_csv(random.Random(n), 20)
        for n in range(3)
    } | {(3, True, False): ""}
    unlisted_files = {(9, True, False): "not announced,1\n" * 50_000}
    output = str(tmp_path / "out")
    landing = write_landing_files(
        tmp_path / "in [a] 100% 邮件+", listed_files | unlisted_files
    )
    paths = [build_landing_path(*key) for key in listed_files]
    manifest_dir = write_manifest(
        tmp_path / "manifests", "first", [*paths, "", f" {paths[0]}\t"]
    )
    bytes_before = get_file_bytes_read(spark)
    with monkeypatch.context() as patch:
        patch.delattr(folders, "listed_files")
        main(["ingest-manifests", f"{landing}/", manifest_dir, output])
    assert get_file_bytes_read(spark) - bytes_before < 200_000
    assert_same_rows(
        read_labeled_records(Store(spark, output)), expected_records(listed_files, True)
    )
    assert ingest_manifest(spark, landing, manifest_dir, output).version == 1
    assert_same_rows(
        ingest_folder(spark, landing, output).read("files").select("file_id"),
        zip([0, 1, 2, 3, 9]),
    )


def test_rejects_path_traversal_absolute_paths_and_globs(spark, tmp_path):
    landing = write_landing_files(tmp_path / "in", {(1, False, False): "inside"})
    outside_dir = write_landing_files(
        tmp_path / "elsewhere", {(2, False, False): "outside"}
    )
    invalid_paths = [
        f"{prefix}/{build_landing_path(2, False, False)}"
        for prefix in ("../elsewhere", outside_dir, "*", "")
    ]
    lines = [
        build_landing_path(1, False, False),
        *invalid_paths,
        "unlabeled/no_header/*.csv",
    ]
    store = ingest_manifest(
        spark,
        landing,
        write_manifest(tmp_path / "manifests", "only", lines),
        str(tmp_path / "out"),
    )
    assert_same_rows(store.read("unlabeled_mail").select("text"), [("inside",)])
    assert_same_rows(store.read("misplaced").select("status"), [("bad_name",)] * 5)


def test_missing_file_fails_without_committing(spark, tmp_path):
    landing = write_landing_files(tmp_path / "in", {(1, False, False): "here"})
    output = str(tmp_path / "out")
    manifest_dir = write_manifest(
        tmp_path / "manifests",
        "only",
        [build_landing_path(n, False, False) for n in (1, 2)],
    )
    with pytest.raises(AnalysisException):
        ingest_manifest(spark, landing, manifest_dir, output)
    assert Store(spark, output).version == 0


def test_stream_ingests_late_arriving_file_after_restart(spark, tmp_path):
    landing = tmp_path / "in"
    manifest_dir = tmp_path / "manifests"
    output = tmp_path / "out"
    command = ["stream-manifests", *map(str, (landing, manifest_dir, output))]
    write_landing_files(
        landing, {(1, True, False): "a,1\nb,0\nc,2", (2, False, True): ""}
    )
    write_manifest(
        manifest_dir,
        "first",
        [build_landing_path(1, True, False), build_landing_path(2, False, True)],
    )
    main(command)
    write_manifest(
        manifest_dir,
        "second",
        [build_landing_path(1, True, False), build_landing_path(3, False, False)],
    )
    with pytest.raises(StreamingQueryException):
        main(command)
    write_landing_files(landing, {(3, False, False): "late"})
    main(command)
    assert_same_rows(
        build_file_report(Store(spark, output)),
        [(1, 1, 1, 0, 1, 2), (2, 0, 0, 0, 0, 0), (3, 0, 0, 1, 0, 4)],
    )
