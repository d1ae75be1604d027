"""End-to-end CLI tests, from ingesting a URL list to printing search results."""

from pathlib import Path

import pytest

from findling import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_refresh_then_search_and_describe(tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        "title,subtitle\nBread,A recipe\nWhat is,ethics in AI\n"
    )
    (tmp_path / "urls.txt").write_text(f"{(tmp_path / 'export.csv').as_uri()}\n\n")
    work_dir_args = ["--work-dir", str(tmp_path / "work")]
    cli.main(
        [
            "refresh",
            str(tmp_path / "urls.txt"),
            *work_dir_args,
            "--allow-files",
            "--top-k",
            "1",
            "--batch-size",
            "1",
        ]
    )
    cli.main(
        [
            "search",
            "bread recipe",
            *work_dir_args,
            "--top-k",
            "1",
            "--preview-width",
            "5",
        ]
    )
    cli.main(["indexes", *work_dir_args])
    assert capsys.readouterr().out.splitlines() == [
        "ID: 1, Score: 1.000000, Title: What is ethics in AI...",
        "ID: 0, Score: 0.816497, Title: Bread...",
        "semantic-search-fast: version 0, 2 records, dimension 384, encoder token-hash-384",
    ]


def test_refresh_from_invalid_sources_publishes_nothing(tmp_path, capsys):
    (tmp_path / "export.csv").write_text("<html>Down for maintenance</html>\n")
    (tmp_path / "urls.txt").write_text((tmp_path / "export.csv").as_uri())
    work_dir_args = ["--work-dir", str(tmp_path / "work")]
    with pytest.raises(SystemExit):
        cli.main(
            ["refresh", str(tmp_path / "urls.txt"), *work_dir_args, "--allow-files"]
        )
    cli.main(["indexes", *work_dir_args])
    captured = capsys.readouterr()
    assert captured.out == ""
    assert "hold 0 usable articles" in captured.err


def test_load_staged_files_then_roll_back_and_compact(tmp_path, capsys):
    lines = [
        "id,metadata",
        "0,{'title': 'stale'}",
        "1,not a literal",
        "0,{'title': 'rye bread'}",
    ]
    (tmp_path / "first.csv").write_text("\n".join(lines))
    (tmp_path / "second.csv").write_text("metadata,id\n{'title': 'bread'},0\n")
    work_dir_args = ["--work-dir", str(tmp_path / "work")]
    for command in (
        ["load", str(tmp_path / "first.csv")],
        ["load", str(tmp_path / "second.csv")],
        ["roll-back", "1"],
    ):
        cli.main([*command, *work_dir_args])
        cli.main(["search", "bread", *work_dir_args])
    assert capsys.readouterr().out.splitlines() == [
        "sent 2 rows to semantic-search-fast",
        "ID: 0, Score: 0.707107, Title: rye bread...",
        "sent 1 rows to semantic-search-fast",
        "ID: 0, Score: 1.000000, Title: bread...",
        "ID: 0, Score: 0.707107, Title: rye bread...",
    ]

    cli.main(["compact", *work_dir_args])
    assert len(capsys.readouterr().out.splitlines()) == 1
    cli.main(["versions", *work_dir_args, "--last", "3"])
    history = [line.partition(" ")[2] for line in capsys.readouterr().out.splitlines()]
    assert history == [
        "version 2: upsert",
        "version 3: roll back to 1",
        "version 4: compact",
    ]


def test_job_runs_with_options_and_writes_output(spark, data_root, tmp_path):
    cli.main(
        [
            "run",
            "batch_manifest",
            f"{data_root}/sf0.001",
            "batch_size=7",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).selectExpr("max(n_rows)").first()[0]
        == 7
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.all_jobs() if f"| `{name}` |" not in readme] == []


def test_user_errors_exit_with_message_instead_of_traceback(tmp_path, capsys):
    for invalid_args in (
        ["search", "x", "--work-dir", str(tmp_path)],
        ["run", "batch_manifest", str(tmp_path), "size=7"],
    ):
        with pytest.raises(SystemExit):
            cli.main(invalid_args)
    stderr = capsys.readouterr().err
    assert "no index 'semantic-search-fast'" in stderr
    assert "batch_manifest has no option 'size'" in stderr
