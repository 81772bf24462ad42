"""Tests for the command-line interface."""

import pytest

from footfall import cli
from footfall.sinks.tables import ParquetTables
from tests.support import compact_json, make_event, make_record, collect_rows


def test_land_job_ingests_branch_job_output_topics(spark, inbox, tmp_path):
    def run(*command, source, output):
        path_args = [
            "--input",
            source,
            "--output",
            output,
            "--checkpoint",
            output / "checkpoint",
        ]
        cli.run(spark, cli.parse_args([*command, *map(str, path_args), "--drain"]))

    inbox.deliver(
        [
            make_record(1, make_event("a", total_price="9")),
            make_record(2, make_event("b", total_price="10")),
        ]
    )
    run(
        "branch",
        "price",
        "--threshold",
        "10",
        source=inbox.folder,
        output=tmp_path / "split",
    )
    run(
        "land",
        "above-.*",
        source=tmp_path / "split" / "topics",
        output=tmp_path / "landed",
    )
    landed_df = ParquetTables(spark, str(tmp_path / "landed" / "tables")).read_stacked()
    assert collect_rows(landed_df, "table_name", "uid") == [("above-10-topic", "b")]


def test_exit_job_uses_last_json_line_per_user(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "log").write_text(
        "".join(compact_json(make_event(intag=page)) + "\r\n\n" for page in "badc")
    )
    command = f"exit --json-lines {tmp_path}/in --output {tmp_path}/out --checkpoint {tmp_path}/progress --strict --drain"
    cli.run(spark, cli.parse_args(command.split()))
    assert collect_rows(
        ParquetTables(spark, f"{tmp_path}/out/tables").read_stacked(), "intag"
    ) == [("c",)]


def test_kafka_options_are_passed_to_reader_and_writer(spark):
    command = "exit --broker kafka.example:9092 --output o --checkpoint c --clock arrival --disorder-seconds 30"
    job = cli.build_job(
        spark,
        cli.parse_args(
            [
                *command.split(),
                "--records-per-batch",
                "5",
                "--kafka-option",
                "kafka.a=b=c",
            ]
        ),
    )
    assert job.disorder_seconds == 30
    assert (
        job.source.reader_options().items()
        >= {"maxOffsetsPerTrigger": "5", "kafka.a": "b=c"}.items()
    )
    assert job.destination.topics.writer_options()["kafka.a"] == "b=c"


def test_query_command_writes_parquet(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "sweep")
    cli.run(
        spark,
        cli.parse_args(
            [
                "query",
                "price_threshold_sweep",
                "--data",
                odd_dir,
                "--output",
                output_path,
            ]
        ),
    )
    assert spark.read.parquet(output_path).count() == 200


def test_list_command_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "exit_as_of Tell who had left" in " ".join(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "command", ["branch price", "branch price --threshold 1.5", "exit --tick-seconds 0"]
)
def test_parse_args_rejects_invalid_options(command, capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(f"{command} --input i --output o --checkpoint c".split())
    assert "must be" in capsys.readouterr().err
