"""Tests for config files and the command-line interface."""

from pathlib import Path

import pytest

from siltgate import Settings, Site, schemas
from siltgate.cli import main
from siltgate.session import pin
from tests.support import bag, day, folder_of, make_df, make_people

EXAMPLES = Path(__file__).parent.parent / "examples"
PERSON_SCHEMA = "id bigint, name string, age bigint"


@pytest.fixture
def files(spark):
    """Provide a function that writes rows to files and returns their directory."""

    def write_rows(rows, schema=PERSON_SCHEMA):
        return pin(make_df(spark, rows, schema)).inputFiles()[0].rpartition("/")[0]

    return write_rows


def run(site, *args):
    return main(["--root", site.root.uri, "--outbox", site.outbox.root.uri, *args])


def test_blank_overrides_preserve_config_values():
    settings = Settings.from_file(str(EXAMPLES / "primary.toml"))

    overridden = settings.override(
        root=" /standby ", outbox="  ", bronze=None, threshold=0.0
    )

    assert overridden == Settings("/standby", outbox=settings.outbox, threshold=0.0)
    assert Settings.from_file(str(EXAMPLES / "replica.toml")).outbox == settings.outbox


@pytest.mark.parametrize(
    "text",
    [
        "threshold = 0.1",
        "root = '/a'\nthreshold = 10",
        "root = '/a'\ntreshold = 0.1",
        "root = '/a'\n[[layout.rules]]\nname = 'r'\ncolumn = 'id'",
    ],
)
def test_invalid_config_exits_with_usage_error(tmp_path, text):
    (tmp_path / "site.toml").write_text(text)

    with pytest.raises(SystemExit, match="2"):
        main(["--config", str(tmp_path / "site.toml"), "report"])


def test_non_timestamp_batch_name_exits_with_usage_error(site):
    with pytest.raises(SystemExit, match="2"):
        run(site, "load", "full", "--batch", "yesterday")


def test_end_to_end_from_primary_publish_to_replica_report(
    site, replica, files, capsys
):
    assert run(site, "load", "full") == 1
    assert (
        run(site, "publish", "full", files([*make_people([1, 2]), (3, None, 1)])) == 0
    )
    assert run(site, "preview") == 0
    assert "over_threshold" in capsys.readouterr().out

    assert (
        run(
            site, "--threshold", "0.5", "load", "full", "--no-history", "--run-id", "r7"
        )
        == 0
    )
    assert not site.silver.exists()

    assert run(replica, "replay", "full") == 0
    assert run(replica, "report") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|Silveractiverecords|2|" in output
    assert "|load|r7|1|[name_not_null]|" in output


def test_commands_succeed_with_nothing_to_process(site):
    assert [run(site, command) for command in ("backlog", "rebuild", "failover")] == [
        0,
        0,
        0,
    ]


def test_existing_files_can_be_adopted_and_checked(site, files):
    existing_dir = files([(1, "Ann", None, day(1))], schemas.LANDING)

    assert run(site, "adopt", "bronze", existing_dir) == 0
    assert run(site, "adopt", "bronze", existing_dir) == 1
    assert run(site, "adopt", "silver", existing_dir) == 1
    assert run(site, "check", existing_dir) == 0
    assert run(site, "history", "--full-refresh") == 0

    assert site.silver.read().count() == 1
    assert site.quarantine.read().select("load_type").collect() == [("unknown",)]


def test_config_supports_custom_record_schema(spark, tmp_path, files):
    config_path = str(EXAMPLES / "contacts.toml")
    options = ["--config", config_path, "--root", str(tmp_path)]
    # The email addresses are synthetic.
    full_rows = [("n", 1, "a@x", day(1)), ("s", 1, "b@x", day(1)), ("s", 2, None, None)]
    partial_rows = [("n", 1, "a@x", day(2)), ("s", 1, "c@x", day(2))]
    schema = "site string, id bigint, email string, last_seen timestamp_ntz"
    batches = [
        ("full", [*full_rows, ("s", 3, "no address", None)]),
        ("partial", partial_rows),
    ]
    for day_num, (load_type, rows) in enumerate(batches, 1):
        main(
            [
                *options,
                "publish",
                load_type,
                files(rows, schema),
                "--batch",
                folder_of(day_num),
            ]
        )

    assert main([*options, "backlog"]) == 0

    site = Site(spark, Settings.from_file(config_path).override(root=str(tmp_path)))
    assert (
        site.quarantine.read().first().row_payload
        == '{"site":"s","id":3,"email":"no address"}'
    )
    assert bag(site.silver.read()) == bag(
        [
            ("n", 1, "a@x", day(2), day(1), None),
            ("s", 1, "b@x", day(1), day(1), day(2)),
            ("s", 1, "c@x", day(2), day(2), None),
            ("s", 2, None, None, day(1), None),
        ]
    )


def test_recover_reload_erase_and_sql_commands(site, files, capsys):
    batch_args = ("partial", "--batch", folder_of(1))
    assert run(site, "publish", *batch_args, files(make_people([1], age=32))) == 0
    assert run(site, "recover", "--no-history") == 0
    assert "accepted" in capsys.readouterr().out

    assert run(site, "publish", *batch_args, files(make_people([1], age=99))) == 0
    assert run(site, "load", *batch_args, "--reload", "--no-history") == 0
    assert run(site, "erase", "2025-01-01") == 0
    assert run(site, "sql", "SELECT 'age ' || age FROM bronze") == 0
    assert "age 99" in capsys.readouterr().out
