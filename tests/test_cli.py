"""The command-line entry point."""

from __future__ import annotations

import pytest

from ledgerlake.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert set(available_jobs()) == {line.split()[0] for line in out.splitlines() if line.strip()}
    assert "top_growth" in available_jobs() and "consolidate" in available_jobs()


def test_runs_a_job_and_writes_parquet(spark, sf0001):
    from ledgerlake.session import fresh_dir

    out = fresh_dir(spark, "cli")
    main(["top_states", sf0001, out, "--master", "local[2]"])
    assert [f.name for f in spark.read.parquet(out).schema.fields] == ["rank", "state", "total"]


def test_unknown_job_is_an_error(sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001])


def test_ingest_writes_the_statement_tables(spark, sf0001, capsys):
    from ledgerlake.session import fresh_dir
    from tests.test_storage import _build_store

    root = fresh_dir(spark, "store")
    _build_store(sf0001, root)
    out = fresh_dir(spark, "ingested")
    main(["ingest", root, out])
    printed = capsys.readouterr().out
    for table in ("statement_archives", "statement_files", "ledger_lines"):
        assert table in printed
        assert spark.read.parquet(f"{out}/{table}.parquet").count() > 0


def test_from_storage_and_a_registry_file_to_answers(spark, sf0001, capsys):
    from ledgerlake import jobs
    from ledgerlake.operators.analytics import top_operators
    from ledgerlake.plans.warehouse import conform_operators
    from ledgerlake.session import fresh_dir
    from ledgerlake.sources.registry import write_registry
    from ledgerlake.tables import Tables
    from tests.compare import spark_rows
    from tests.test_storage import _build_store

    registry = Tables(spark, sf0001).registry_rows
    root, file, out, answer = (fresh_dir(spark, name) for name in ("store", "registry", "ingested", "answer"))
    _build_store(sf0001, root)
    write_registry(registry, file)
    main(["ingest", root, out, "--registry", f"{file}-absent", file])
    for _ in range(2):  # loading again replaces what was loaded
        main(["load", out])
    assert "expenses_loaded" in capsys.readouterr().out
    main(["top_operators", out, answer])
    expected = spark_rows(top_operators(jobs.load_dated_warehouse(spark, sf0001), conform_operators(registry)))
    assert expected and spark_rows(spark.read.parquet(answer)) == expected
    with pytest.raises(SystemExit):
        main(["ingest", root, out, "--registry", f"{file}-absent"])
