"""The feed of replaced totals, and account codes by description."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from ledgerlake.plans.account_codes import fill_account_codes, fitting_codes
from ledgerlake.plans.restatements import claim_lines_per_file, current_totals, restatement_candidates
from ledgerlake.session import ensure_checkpoint_dir, fresh_dir
from ledgerlake.sources.archives import derive_period_from_file
from ledgerlake.streaming.incremental import totals_per_file
from ledgerlake.streaming.restatement_feed import RestatementFeed
from ledgerlake.tables import Tables
from tests.compare import spark_rows


def test_feed_ends_with_the_current_totals_however_files_are_grouped(spark, sf0001):
    t = Tables(spark, sf0001)
    files = t.statement_files.orderBy("landed_at", "file_id").collect()
    feeds = []
    for cuts in ([0, len(files)], [0, len(files) // 3, len(files) // 2, len(files)]):
        landing, output, checkpoint = (fresh_dir(spark, name) for name in ("landing", "restatements", "stream-checkpoint"))
        for start, end in zip(cuts, cuts[1:]):
            spark.createDataFrame(files[start:end], t.statement_files.schema).coalesce(1).write.mode("append").parquet(landing)
            feed = RestatementFeed(spark, t.statement_archives, t.ledger_lines, output, checkpoint)  # stopped and started again
            feed.run(landing)
        feeds.append(spark_rows(feed.restatements()))
    assert feeds[0] == feeds[1]
    last = {}
    for row in feed.restatements().orderBy("landed_at", "file_id").collect():
        before = last.get((row.operator_id, row.year, row.quarter), (None, None, None))
        assert (row.previous_file_id, row.previous_total) == (before[0], before[2])
        last[row.operator_id, row.year, row.quarter] = (row.file_id, row.lines, row.total)
    current = current_totals(restatement_candidates(t.statement_archives, t.statement_files, t.ledger_lines)).collect()
    assert last == {(r.operator_id, r.year, r.quarter): (r.file_id, r.lines, r.total) for r in current}
    assert any(isinstance(r.change, Decimal) for r in feed.restatements().collect())


def joins_above(df, column: str) -> list[str]:
    """The joins that rows of the file scan with ``column`` pass through, innermost first."""
    plan = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    at = next(i for i, node in enumerate(plan) if re.match(rf"\W*FileScan.*\b{column}#", node))
    depth, above = re.search(r"\w", plan[at]).start(), []
    for node in reversed(plan[:at]):
        start = re.search(r"\w", node).start()
        if start < depth:
            depth = start
            above.append(node)
    return [node for node in above if "Join" in node]


def test_period_totals_copy_files_not_claim_lines(spark, sf0001):
    t = Tables(spark, sf0001)
    path = fresh_dir(spark, "claims")
    claim_lines_per_file(t.statement_files, t.ledger_lines).write.parquet(path)
    totals = totals_per_file(spark.read.parquet(path), derive_period_from_file(t.statement_archives, t.statement_files))
    joins = joins_above(totals, "amount")
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0]


def test_claim_totals_join_lines_to_their_files_once(spark, sf0001):
    t = Tables(spark, sf0001)
    joins = joins_above(restatement_candidates(t.statement_archives, t.statement_files, t.ledger_lines), "fields")
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0]


def test_lines_without_a_code_take_the_fitting_one(spark):
    # made-up statement lines
    names = "file_id bigint, archive_id bigint, member_path string, encoding string, header array<string>, landed_at timestamp"
    at = datetime(2023, 1, 1)
    files = spark.createDataFrame(
        [(1, None, "a.csv", None, ["CD_CONTA", "DESCRICAO"], at), (2, None, "b.csv", None, ["DESCRICAO"], at)], names
    )
    coded = [("411", "Eventos de exames"), ("411", "EVENTOS DE EXAMES"), ("412", "Eventos de terapias"), ("311", "Receitas"), ("312", "receitas"), ("311", "RECEITAS")]
    bare = ["eventos de exames ", "terapias diversas", "receitas", "xyz", "", None]
    rows = [(1, i, [c, d]) for i, (c, d) in enumerate(coded)] + [(1, 9, [" ", "Eventos de exames"])] + [(2, i, [d]) for i, d in enumerate(bare)]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, fields array<string>")
    got = {(r.file_id, r.line_no): (r.known, r.account) for r in fill_account_codes(files, lines).collect()}
    assert got == {(1, 9): (True, "411"), (2, 0): (True, "411"), (2, 1): (False, "412"), (2, 2): (False, "311"), (2, 3): (False, "311")}
    without = fill_account_codes(files.where("file_id = 2"), lines).collect()
    assert len(without) == 4 and {(r.known, r.account) for r in without} == {(False, None)}


def test_words_do_not_carry_the_text_they_come_from(spark):
    """A long description must not be copied for each of its words."""
    ensure_checkpoint_dir(spark)
    # made-up descriptions
    counts = spark.createDataFrame([("eventos de exames", "411", 3), ("receitas diversas", "311", 2)], "description string, code string, lines bigint")
    wanted = spark.createDataFrame([("exames " * 50 + "novos",), ("receitas de exames diversas",)], "description string")
    codes = fitting_codes(wanted, counts)
    kept = re.findall(r"Generate explode\(\S+\), \[(.*?)\]", codes._jdf.queryExecution().sparkPlan().toString())
    assert kept and not any("description" in columns for columns in kept)
    assert {(r.description[:8], r.known, r.account) for r in codes.collect()} == {("exames e", False, "411"), ("receitas", False, "311")}
