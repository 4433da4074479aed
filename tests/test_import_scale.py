"""Tests that importing many small documents does not take one Spark task or JVM call per file."""

from tests.effort import measure_execution
from tests.rows import day, values
from tests.test_scale import configured
from tickerloom.sources.document_files import list_document_files, read_document_files
from tickerloom.sources.files import Location


def test_directory_listing_uses_few_jvm_calls(spark, tmp_path, monkeypatch):
    names = [*map(str, range(300)), "a, b", "x%2F y", "é\nz", "back\\slash"]
    for name in [*names, "_SUCCESS", ".hidden"]:
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: calls.append(command) or send(command, **kwargs),
    )
    assert Location(spark, str(tmp_path)).children() == sorted(names)
    assert sum(command.startswith("c\n") for command in calls) < 50


def test_small_documents_are_batched_into_few_tasks(spark, tmp_path):
    (tmp_path / str(day(0))).mkdir()
    for n in range(100):
        (tmp_path / f"{day(0)}/{n}_0_A.json").write_text("{}")
    (files,) = list_document_files(spark, str(tmp_path))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        documents = read_document_files(spark, str(tmp_path), files)
        assert measure_execution(documents.collect).tasks < 20
    assert values(documents, "outcome") == ["document"] * 100
