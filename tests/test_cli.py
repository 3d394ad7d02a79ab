"""Tests for the command-line interface."""

import pytest

from logloom.cli import main
from tests.support.models import messages


def test_cli_runs_producer_and_consumer(spark, odd, output, capsys):
    log_path = f"{output}/log"
    result_path = f"{output}/result"
    settings = ["--set", "topic=007", "--set", "partitions=1"]
    main(
        [
            "produce",
            "produce_numbered_text",
            "--data",
            odd.path,
            "--output",
            log_path,
            *settings,
        ]
    )
    assert "message_no" in capsys.readouterr().out

    options = [
        "--result",
        result_path,
        "--set",
        'subscription=["^0"]',
        "--files-per-batch",
        "5",
    ]
    main(
        [
            "consume",
            "consume_and_log_records",
            "--data",
            log_path,
            "--output",
            f"{output}/consumer",
            *options,
        ]
    )
    rows = spark.read.parquet(result_path).collect()
    assert len(rows) == len(messages(odd, "note"))
    assert all(row.log_line.startswith("Message on 007[0]@") for row in rows)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["publish", "produce_person_records"], "invalid choice: 'publish'"),
        (
            ["consume", "produce_person_records"],
            "invalid choice: 'produce_person_records'",
        ),
        (["produce", "produce_person_records", "--data", "in"], "required: --output"),
        (
            ["ordering", "late_events", "--data", "in", "--set", "speed=1"],
            "unknown parameter 'speed'",
        ),
        (
            ["ordering", "late_events", "--data", "in", "--set", "delay_s=soon"],
            "delay_s=soon",
        ),
    ],
)
def test_cli_rejects_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
