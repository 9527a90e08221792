"""Tests for the corpus jobs CLI. The insult and password used here are fake test data."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tablewright
from tablewright.llm import __main__ as command_line
from tablewright.llm import jobs
from tablewright.llm.core.tables import SCHEMAS
from tablewright.llm.neighbours import VectorIndex
from tablewright.llm.secrets import SecretModel
from tablewright.llm.toxicity import ENGLISH
from tests.llm.support import make_df, read_sample_rows
from tests.support.compare import assert_same_rows, rows_of


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory, monkeypatch):
    """Return a helper that writes input tables, runs a CLI command in the shared Spark session, and reads its output."""
    monkeypatch.setattr(command_line, "get_session", lambda: spark)

    def run_command(*args, **tables):
        for name, rows in tables.items():
            make_df(spark, rows, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        output_path = f"{tmp_path_factory.mktemp('run')}/result"
        command_line.main([*args, "--input", str(tmp_path), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_job_ships_package_to_executors_and_writes_output(
    sample_dir, tmp_path, output_dir
):
    program = "import sys; sys.path.append(sys.argv[1]); from tablewright.llm.__main__ import main; main(sys.argv[2:])"
    args = [
        Path(tablewright.__file__).parents[1],
        "token_counts",
        "--input",
        sample_dir,
        "--output",
        output_dir,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", program, *args], cwd=tmp_path, env=env, check=True
    )
    assert len(pq.read_table(output_dir)) == len(
        read_sample_rows(sample_dir, "documents", "doc_id")
    )


def test_every_job_runs_in_new_application_without_package_on_executors(
    spark, tmp_path
):
    text = "one two three four five six seven eight nine ten"
    timestamp = datetime(2025, 1, 1)
    extra_docs_for_sampling = [
        (doc_id, f"{text} {doc_id} {text}") for doc_id in range(3, 23)
    ]
    tables = {
        "documents": [
            (1, f"{text} and so on"),
            (2, f"{text} and so on again"),
            *extra_docs_for_sampling,
        ],
        "benchmark": [(1, "and so")],
        "labels": [(1, 1, 0)],
        "embeddings": [(0, [1.0] * 64), (1, [2.0] * 64)],
        "captures": [("http://b%61d.example", timestamp)],
        "list_entries": [("spam", "bad.example", "block", timestamp)],
    }
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name], partitions=1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    job_names = [*jobs.__all__, "pipeline"]
    script = Path(__file__).with_name("fresh_applications.py")
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}

    def run_jobs_sequentially(job_batch):
        command = [
            sys.executable,
            script,
            Path(tablewright.__file__).parents[1],
            tmp_path,
            *job_batch,
        ]
        return subprocess.check_output(command, cwd=tmp_path, env=env, text=True)

    with ThreadPoolExecutor() as pool:
        stdout = "".join(
            pool.map(
                run_jobs_sequentially, [job_names[:6], job_names[6:-1], job_names[-1:]]
            )
        )
    assert stdout.splitlines() == [f"{name} False True" for name in job_names]


def test_custom_lexicon_does_not_require_labels(spark, run, tmp_path):
    ENGLISH.with_insults({"grxa": 2.0}).save(spark, path := f"{tmp_path}/lexicon.json")
    scores_df = run(
        "toxicity_scores",
        "--option",
        f"lexicon_path={path}",
        documents=[(1, "Grxa!"), (2, "Hello.")],
    )
    assert_same_rows(scores_df.select("doc_id", "predicted"), [(1, 1), (2, 0)])


@pytest.mark.parametrize(
    "job, option", [("secret_scan", "model_path"), ("nearest_neighbours", "index_dir")]
)
def test_second_run_loads_saved_model_without_refitting(
    run, tmp_path, monkeypatch, job, option
):
    args = job, "--option", f"{option}={tmp_path}/model"
    embeddings = [(0, [1.0, 0.0]), (1, [0.0, 1.0])]
    first_run_rows = rows_of(
        run(
            *args, documents=[(1, "password=3fa94c01be77d2a6c5")], embeddings=embeddings
        )
    )
    monkeypatch.delattr(SecretModel, "fit")
    monkeypatch.delattr(VectorIndex, "build")
    assert len(first_run_rows) == 1 and rows_of(run(*args)) == first_run_rows


def test_capture_verdicts_use_list_entries_from_input_dir(run):
    captures = [
        ("https://www.spam.example/a", datetime(2025, month, 1)) for month in (1, 2, 3)
    ]
    entries = [
        ("spam", "spam.example", "block", datetime(2025, 2, 1), datetime(2025, 3, 1))
    ]
    verdicts_df = run(
        "capture_verdicts", captures=captures, list_entries=entries
    ).orderBy("fetched_at")
    assert [row.verdict for row in verdicts_df.collect()] == [
        "unlisted",
        "block",
        "unlisted",
    ]


def test_unknown_option_exits_and_lists_valid_options(run, capsys):
    with pytest.raises(SystemExit):
        run("document_shards", "--option", "shard=3")
    assert "no option shard; it has shards" in capsys.readouterr().err
