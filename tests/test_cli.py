"""Tests for the CLI, settings files, and filesystem-backed inboxes."""

import os

import pytest

from pricetide import cli
from pricetide.settings import SettingsError, Sites, SiteSettings
from pricetide.sources.inbox_folder import read_inbox_folder, with_inbox_folder
from pricetide.sources.tables import Tables
from tests.support import files
from tests.support.tables import MORNING, good, rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def write_inbox_file(root, path: str, content: bytes) -> None:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    os.utime(file, (MORNING.timestamp(),) * 2)


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    jobs = dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert {"run_all_sites", "feed_unico", "stream_min_prices"} <= jobs.keys()
    assert "load_feed" not in jobs


def test_rejects_inapplicable_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "validate_catalog", "--tables", "in", "--run-at", "2024-03-15"]
        )
    assert "--run-at does not apply" in capsys.readouterr().err


def test_site_settings_apply_defaults_and_reject_invalid_values(tmp_path):
    path = tmp_path / "sites.toml"
    path.write_text(
        "[defaults]\nown_seller_id = 7\n[sites.a]\ncollect_stocks = true\n"
        '[sites.b]\nline_value_threshold = "much"\n'
    )
    sites = Sites.load(path)
    assert sites.settings("a") == SiteSettings(own_seller_id=7, collect_stocks=True)
    assert sites.settings("unlisted") == SiteSettings(own_seller_id=7)
    with pytest.raises(SettingsError, match="line_value_threshold"):
        sites.settings("b")


def test_logs_skipped_inbox_files(spark, tmp_path, caplog):
    for path, content in {
        "a/ok": b"1",
        "a/x/y/deep": b"1",
        "a/_own": b"1",
        "a/empty": b"",
    }.items():
        write_inbox_file(tmp_path, path, content)
    with_inbox_folder(spark, Tables.open(spark, "unused"), str(tmp_path))
    assert "3 files" in caplog.text


def test_reads_folder_as_inbox(spark, tmp_path):
    root = tmp_path / "drop box"
    for path in (
        "a/list 100%.csv",
        "a/shops/one.csv",
        "b/list 100%.csv",
        "a/x/y/deep.csv",
        "stray",
    ):
        write_inbox_file(root, path, b"same")

    inbox_df = read_inbox_folder(spark, str(root))

    assert rows(inbox_df.drop("file_id")) == [
        ("a", None, "list 100%.csv", MORNING, b"same"),
        ("a", "shops", "one.csv", MORNING, b"same"),
        ("b", None, "list 100%.csv", MORNING, b"same"),
    ]
    assert len(set(rows(inbox_df, "file_id"))) == 3


def test_run_all_sites_end_to_end(spark, given, tmp_path, output_dir):
    workbook = files.xls({"A": {(1, 0): "000001", (1, 2): 12.5, (1, 3): "Acme"}})
    for site in ("north", "typo"):
        write_inbox_file(tmp_path / "inbox", f"{site}/wholesale.xls", workbook)
    (tmp_path / "sites.toml").write_text("[sites.typo]\nstocks = true\n")
    options = {
        "--tables": given(
            feed_formats=[("sale", "katrenvrn", "Acme", None, 70)], products=[good(1)]
        ),
        "--inbox": tmp_path / "inbox",
        "--settings": tmp_path / "sites.toml",
        "--output": output_dir,
        "--save": tmp_path / "report",
    }

    exit_code = cli.main(
        [
            "run",
            "run_all_sites",
            *(str(arg) for pair in options.items() for arg in pair),
        ]
    )

    assert exit_code == 1
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert rows(report_df, "site", "prices_written") == [("north", 1), ("typo", None)]


def test_streams_from_inbox_folder(given, tmp_path, output_dir, capsys):
    content = b"title\nheader\n;000001;12,34;;;;15.03.2024;Acme"
    write_inbox_file(tmp_path / "inbox", "north/dated list.csv", content)
    data_dir = given(
        feed_formats=[("dated", "april_krdcsv", "Acme", None, 70)], products=[good(1)]
    )
    args = [
        "--tables",
        data_dir,
        "--inbox",
        str(tmp_path / "inbox"),
        "--output",
        output_dir,
    ]

    assert cli.main(["run", "stream_inbox_ingest", *args]) == 0

    assert "12.34" in capsys.readouterr().out
