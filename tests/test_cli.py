"""End-to-end tests of the CLI jobs on file inputs. All comments and word lists are synthetic."""

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.expected import Expected
from tests.made_up import generate_synthetic_tables, write_table
from tests.test_worked_example import TEST, TRAIN
from undertone.cli import main
from undertone.operators.cleaning import extract_terms
from undertone.plans import tuning
from undertone.queries import matrix_sql
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.models import load_model
from undertone.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and splits its stdout into rows of tokens."""

    def run_command(*args):
        capsys.readouterr()
        main([str(arg) for arg in args])
        return [line.split() for line in capsys.readouterr().out.splitlines()]

    return run_command


def read_output_lines(output_dir) -> list[str]:
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def test_clean_writes_one_line_per_input_line_and_overwrites_output(run, tmp_path):
    (tmp_path / "stop.txt").write_text("yang\n")
    (tmp_path / "roots.txt").write_text("makan 120\nmakan 7\nbuku\n")
    (tmp_path / "lemmas.csv").write_text("form,lemma\nmkn,dimakan\n")
    (tmp_path / "a.txt").write_bytes(
        "\ufeffYang gol2 bukunya\r\ndi 123\rMKN\nMKN".encode()
    )
    (tmp_path / "b.txt").write_text("buku-buku\n")
    output = tmp_path / "missing" / "cleaned"
    for _ in range(2):
        run(
            *("clean", "--output", output, "--lemmas", tmp_path / "lemmas.csv"),
            *(
                "--stopwords",
                tmp_path / "stop.txt",
                "--dictionary",
                tmp_path / "roots.txt",
            ),
            *("--text", "train", "sara", tmp_path / "a.txt"),
            *("--text", "test", "normal", tmp_path / "b.txt"),
        )
    assert read_output_lines(output / "corpus=train/label=sara") == [
        "",
        "gol buku",
        "makan",
        "makan",
    ]
    assert read_output_lines(output / "corpus=test/label=normal") == ["bukubuku"]


def test_clean_fails_on_unwritable_output_path(run, data_dir, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(Exception, match="(?i)director|mkdirs"):
        run(
            *("clean", "--files", f"{data_dir}/comment_files.parquet"),
            *("--lexicons", data_dir, "--output", tmp_path / "file" / "cleaned"),
        )


def test_tune_reads_one_text_file_per_split_and_label(run, tmp_path):
    file_args = []
    for split, rows in (("train", TRAIN), ("test", TEST)):
        for label in ("flagged", "normal"):
            path = tmp_path / f"{split}-{label}.txt"
            path.write_text("".join(f"{row[2]}\n" for row in rows if row[1] == label))
            file_args += [f"--{split}", label, path]
    tuning_args = (
        "--ranks 2 --thresholds 0.5 0.8 --neighbors 3 --positive flagged".split()
    )
    assert [row[:6] for row in run("tune", *file_args, *tuning_args)] == [
        ["k", "threshold", "tp", "fp", "fn", "tn"],
        ["2", "0.8", "2", "0", "2", "2"],
        ["2", "0.5", "2", "1", "2", "1"],
    ]


def test_run_resumes_from_completed_intermediate_output(
    run, data_dir, tmp_path, monkeypatch
):
    command = [
        "run",
        "--files",
        f"{data_dir}/comment_files.parquet",
        "--lexicons",
        data_dir,
    ]
    command += ["--hand-off", tmp_path]
    first_report = run(*command)
    monkeypatch.delattr(tuning, "extract_terms")
    assert run(*command) == first_report
    assert len(first_report) == 11

    other_files = tmp_path / "other.parquet"
    write_table(
        other_files, "comment_files", generate_synthetic_tables()["comment_files"][1:]
    )
    with pytest.raises(ValueError, match="made from other files"):
        run(*command, "--files", other_files)


@pytest.mark.parametrize(
    "option, table, sql",
    [
        ("--lines", "train_lines", matrix_sql.DOCUMENT_TERM_MATRIX),
        ("--comments", "raw_comments", matrix_sql.RAW_DOCUMENT_TERM_MATRIX),
    ],
    ids=["cleaned", "raw"],
)
def test_matrix_writes_entries_documents_and_vocabulary(
    run, spark, data_dir, tmp_path, option, table, sql
):
    source_args = (option, f"{data_dir}/{table}.parquet")
    run("matrix", *source_args, "--lexicons", data_dir, "--output", tmp_path)
    entries, documents, vocabulary = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("entries", "documents", "vocabulary")
    )
    columns = [documents.columns[0], "term_id", "label", "term", "tf", "weight"]
    joined_df = (
        entries.join(vocabulary, ["term_id", "term"])
        .drop("label")
        .join(documents, columns[0])
    )
    assert_matches_sql(joined_df.select(columns), sql, data_dir)


def test_query_writes_result(run, spark, data_dir, tmp_path):
    run(
        "query",
        "--name",
        "build_vocabulary",
        "--tables",
        data_dir,
        "--output",
        tmp_path,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), matrix_sql.BUILD_VOCABULARY, data_dir
    )


@pytest.fixture(scope="module")
def expected(data_dir):
    return Expected(data_dir)


@pytest.fixture(scope="module")
def corpus(data_dir):
    """Return the CLI arguments for the training lines and their updates."""
    lines_path, updates_path = (
        f"{data_dir}/train_{name}.parquet" for name in ("lines", "updates")
    )
    return "--lines", lines_path, "--updates", updates_path


@pytest.fixture(scope="module")
def model(spark, corpus, tmp_path_factory):
    """Fit and save a model, and return the CLI arguments that point to it."""
    model_args = "--model", str(tmp_path_factory.mktemp("model"))
    main(["fit", *corpus[:2], *model_args])
    return model_args


@pytest.fixture
def feed(data_dir, tmp_path):
    """Write the raw comments and return the CLI arguments for comments, lexicons and output."""
    input_dir = tmp_path / "inbox"
    write_table(
        input_dir / "all.parquet",
        "raw_comments",
        generate_synthetic_tables()["raw_comments"],
    )
    return (
        "--comments",
        input_dir,
        "--lexicons",
        data_dir,
        "--output",
        tmp_path / "output",
    )


def test_rate_concepts(run, model, data_dir, expected):
    report = run("rate-concepts", *model, "--lines", f"{data_dir}/test_lines.parquet")
    expected_test_values = [
        row[3] for row in expected.concept_coherence() if row[1] == "test"
    ]
    assert [int(row[2]) for row in report[1:]] == expected_test_values


def test_propose_repairs_writes_valid_lemmas_without_overwriting_lexicons(
    run, spark, feed, data_dir
):
    run("propose-repairs", *feed)
    proposed = read_table(spark, str(feed[-1]), "lemma_forms")
    lexicons = replace(read_lexicon_tables(spark, data_dir), lemmas=proposed)
    cleaned = collect_rows(
        extract_terms(proposed.selectExpr("form", "lemma", "form AS text"), lexicons)
    )
    assert cleaned and all(terms == [lemma] for _, lemma, terms in cleaned)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("propose-repairs", *feed[:-1], data_dir)


def test_describe_and_find(run, model, expected):
    assert len(run("describe", *model, "--concepts", 2, "--top", 3)) == 1 + 6
    expected_neighbors = expected.model.neighbors(brute_force.split("badok kilur"), n=4)
    report = run("find", *model, "--query", "badok kilur", "--top", 4)
    assert [int(row[1]) for row in report[1:]] == [
        expected.model.ids[i] for i, _ in expected_neighbors
    ]
    for search_args in (
        ("--term", "badok"),
        ("--terms-like", "badok"),
        ("--doc", 2**63 - 1),
    ):
        assert len(run("find", *model, *search_args)) == 1 + 10


@pytest.mark.parametrize("command, table", [("score", ""), ("moderate", "predictions")])
def test_batch_and_streaming_scores_match(
    run, spark, model, feed, expected, command, table
):
    run(command, *model, *feed)
    output_df = spark.read.parquet(str(feed[-1] / table)).drop("batch")
    assert_same_rows(output_df, expected.score_raw_comments())


@pytest.mark.parametrize(
    "command, table",
    [
        ("embed", ""),
        ("stream-flag-rates", "hours"),
        ("stream-drift", "days"),
        ("stream-searches", "matches"),
    ],
)
def test_other_feed_jobs_write_non_empty_output(
    run, spark, data_dir, model, feed, command, table
):
    request_args = (
        ("--requests", f"{data_dir}/search_requests.parquet")
        if table == "matches"
        else ()
    )
    run(command, *model, *feed, *request_args)
    assert spark.read.parquet(str(feed[-1] / table)).count() > 0


def test_update_index_makes_new_document_searchable(
    run, model, corpus, expected, tmp_path
):
    new_id = max(set(expected.updated_model.ids) - set(expected.model.ids))
    run("update-index", *model, *corpus, "--index", tmp_path)
    report = run("find", *model, "--index", tmp_path, "--doc", new_id)
    assert int(report[1][1]) == new_id


def test_update_vocabulary(run, spark, corpus, expected, tmp_path):
    output = str(tmp_path / "vocabulary")
    run(
        "update-vocabulary",
        *corpus,
        "--statistics",
        tmp_path / "counts",
        "--output",
        output,
    )
    output_df = spark.read.parquet(output).select("term_id", "term")
    assert_same_rows(output_df, enumerate(expected.updated_model.terms))


def test_refresh_creates_new_model_version(run, model, corpus, expected, tmp_path):
    model_dir = shutil.copytree(model[1], tmp_path / "model")
    sigma = [float(row[1]) for row in run("refresh", "--model", model_dir, *corpus)[1:]]
    assert sigma == pytest.approx(expected.updated_model.sigma, rel=0.01)
    assert sorted(version.name for version in model_dir.iterdir()) == [
        "version=1",
        "version=2",
    ]


def test_refresh_preserves_rank_and_vocabulary_size(run, spark, corpus, tmp_path):
    run("fit", *corpus[:2], "--model", tmp_path, "--rank", 40, "--max-terms", 100)
    run("refresh", "--model", tmp_path, *corpus)
    assert load_model(spark, f"{tmp_path}/version=2").space.factors.shape == (40, 100)


@pytest.mark.parametrize(
    "review, served", [("sara", "candidate"), ("normal", "current")]
)
def test_retrain_promotes_candidate_only_if_no_worse_than_current(
    run, data_dir, model, corpus, expected, tmp_path, review, served
):
    lines = expected.lines("test_lines")
    flagged_row = next(row for row in lines if expected.model.score(row[2]) > 0.9)
    text = " ".join(flagged_row[2])
    table_paths = (tmp_path / "test.parquet", tmp_path / "feed.parquet")
    write_table(table_paths[0], "test_lines", [(1, "sara", text)])
    reviews = [
        (comment_id, 1, review, f"{text} " * 5, None, None) for comment_id in range(10)
    ]
    write_table(table_paths[1], "raw_comments", reviews)

    model_dir = shutil.copytree(model[1], tmp_path / "model")
    report = run(
        *("retrain", "--model", model_dir, *corpus[:2], "--lexicons", data_dir),
        *(
            "--test-lines",
            table_paths[0],
            "--comments",
            table_paths[1],
            "--output",
            tmp_path / "output",
        ),
    )
    assert [row[0] for row in report if row[-1] == "True"] == [served]
    assert len(list(model_dir.iterdir())) == 1 + (served == "candidate")
