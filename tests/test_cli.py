"""End-to-end tests for the command-line interface."""

import json

from dewline.cli import main, topic
from dewline.sources.topics import FolderTopic, KafkaTopic
from tests.builders import at, rows

READINGS = [(4, at("20:17:10"), 22.8, 50.2), (1, at("20:19:00"), 20.0, 40.0)]


def test_parses_topic_uris():
    assert topic("kafka://a:9092,b:9092/readings") == KafkaTopic(
        "a:9092,b:9092", "readings"
    )
    assert topic("hdfs:///topics/readings") == FolderTopic("hdfs:///topics/readings")


def test_publish_then_run_then_consume(
    spark, make_tables, folder, monkeypatch, capsys, caplog
):
    for name in ("input", "output", "types", "folder"):
        monkeypatch.setenv(f"DEWLINE_{name.upper()}", f"{folder}/{name}")
    assert main(["publish", "--data-dir", make_tables(readings=READINGS)]) == 0
    assert "отправил 2 событий" in caplog.text

    assert main(["run", "--standard-types", "--start", "earliest", "--once"]) == 0
    expected_line = (
        "окно 20:17 тип Метеостанция событий 1 средняя темп 22.8 медиана влажн 50.2"
    )
    assert capsys.readouterr().out.splitlines() == [expected_line]

    assert main(["consume"]) == 0
    assert json.loads(capsys.readouterr().out)["median_humidity"] == 50.2
    assert main(["consume", "--save", f"{folder}/saved"]) == 0
    assert rows(spark.read.parquet(f"{folder}/saved"), "median_humidity") == [(50.2,)]


def test_unreachable_broker_exits_with_single_line_error(
    spark, kafka, make_tables, folder, caplog
):
    location_args = ["--input=kafka://nowhere:9092/in", f"--folder={folder}"]
    assert (
        main(
            ["run", *location_args, f"--output={folder}/out", f"--types={folder}/types"]
        )
        == 1
    )
    assert (
        main(["publish", *location_args, "--data-dir", make_tables(readings=READINGS)])
        == 1
    )
    errors = [
        record.message for record in caplog.records if record.name == "dewline.cli"
    ]
    for error, operation in zip(errors, ("read", "publish to"), strict=True):
        assert f"cannot {operation} the topic in at nowhere:9092" in error
        assert error.endswith("no broker answered") and "\n" not in error


def test_run_with_embedded_publisher(spark, make_tables, folder, capsys, caplog):
    location_args = [
        f"--{name}={folder}/{name}" for name in ("input", "output", "types", "folder")
    ]
    assert main(["run", *location_args, "--with-publisher"]) == 1

    data_dir = make_tables(readings=READINGS, loads=[(1, at("00:00"), 4, "Roof")])
    assert (
        main(
            [
                "run",
                *location_args,
                "--with-publisher",
                "--once",
                "--data-dir",
                data_dir,
            ]
        )
        == 0
    )
    assert "окно 20:17 тип Roof" in capsys.readouterr().out
    assert "по типам id1 1 id2 0 id3 0 id4 1" in caplog.text


def test_runs_job_by_name_with_settings(spark, make_tables, folder):
    data_dir = make_tables(readings=READINGS)
    args = ["--data-dir", data_dir, "--settings", '{"minutes": 30}', "--save", folder]
    assert main(["job", "window_aggregates", *args]) == 0
    assert rows(spark.read.parquet(folder), "window_time", "device_type") == [
        ("20:00", "Loft")
    ]
