"""One entry point per job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding one ``NAME.parquet`` per table (statement archives, files
and lines, the registry export, and the loaded star schema, unless a warehouse was loaded there). Each job reads what it needs,
runs on Spark and returns a lazy DataFrame; jobs that publish or export write under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions import amounts
from ledgerlake.operators import analytics, coverage, cube, forecast, ledger, lookup, number_formats, registry, sketches
from ledgerlake.plans import consolidate as consolidation_plan
from ledgerlake.plans import balances, development, loss_ratio as ratios, refresh, report, restatements, trailing, warehouse
from ledgerlake.plans import operator_history as registrations
from ledgerlake.session import fresh_dir
from ledgerlake.sources import archives, delimited, statements
from ledgerlake.sources import registry as registry_io
from ledgerlake.tables import OPERATORS_SCHEMA, Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return warehouse.LoadedTables(spark, tables_dir)


# Star-schema analytics -------------------------------------------------------------------


def join_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense rows paired with their registered operators."""
    t = _t(spark, tables_dir)
    return analytics.join_operators(t.claim_expenses, t.plan_operators)


def quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First- and third-quarter totals of 2023 per registered operator."""
    t = _t(spark, tables_dir)
    return analytics.quarter_totals(t.claim_expenses, t.plan_operators)


def top_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five operators whose expenses grew most from the first to the third quarter of 2023."""
    t = _t(spark, tables_dir)
    return analytics.top_growth(t.claim_expenses, t.plan_operators)


def state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean expense row of the top five states."""
    t = _t(spark, tables_dir)
    return analytics.state_distribution(t.claim_expenses, t.plan_operators)


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five states with the largest registered expense totals."""
    t = _t(spark, tables_dir)
    return analytics.top_states(t.claim_expenses, t.plan_operators)


def market_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market mean expense row per quarter label."""
    return analytics.market_mean(_t(spark, tables_dir).claim_expenses)


def flag_above_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every expense row flagged when above its quarter's market mean."""
    return analytics.flag_above_market(_t(spark, tables_dir).claim_expenses)


def above_market_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered operators with at least two rows above their quarter's market mean."""
    t = _t(spark, tables_dir)
    return analytics.above_market_operators(t.claim_expenses, t.plan_operators)


def above_market_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered operators above the market mean in at least two distinct quarters."""
    t = _t(spark, tables_dir)
    return analytics.above_market_quarters(t.claim_expenses, t.plan_operators)


def overall_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total and mean expense row of the fact table."""
    return analytics.overall_stats(_t(spark, tables_dir).claim_expenses)


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's summary record."""
    t = _t(spark, tables_dir)
    return analytics.dashboard_summary(t.claim_expenses, t.plan_operators)


def state_quarter_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2023 totals per state, one column per quarter."""
    t = _t(spark, tables_dir)
    return analytics.state_quarter_matrix(t.claim_expenses, t.plan_operators)


def modality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and means per kind of operator."""
    t = _t(spark, tables_dir)
    return analytics.modality_distribution(t.claim_expenses, t.plan_operators)


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, totals and active operators per year and quarter."""
    return analytics.period_totals(_t(spark, tables_dir).claim_expenses)


def orphan_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses of ids missing from the dimension."""
    t = _t(spark, tables_dir)
    return analytics.orphan_expenses(t.claim_expenses, t.plan_operators)


def duplicate_operator_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension ids that occur more than once."""
    return analytics.duplicate_operator_ids(_t(spark, tables_dir).plan_operators)


def top_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five operator names with the largest registered totals."""
    t = _t(spark, tables_dir)
    return analytics.top_operators(t.claim_expenses, t.plan_operators)


def operator_rank_in_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest registered operators within each state."""
    t = _t(spark, tables_dir)
    return analytics.operator_rank_in_state(t.claim_expenses, t.plan_operators)


def quarter_over_quarter_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's change from the previous calendar quarter."""
    return analytics.quarter_over_quarter_growth(_t(spark, tables_dir).claim_expenses)


def operator_quarterly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's mean and spread of quarterly totals."""
    return analytics.operator_quarterly_mean(_t(spark, tables_dir).claim_expenses)


def flag_outlier_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows more than three deviations above their operator's mean."""
    return analytics.flag_outlier_expenses(_t(spark, tables_dir).claim_expenses)


def operator_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean and spread of positive expenses per operator name and state."""
    t = _t(spark, tables_dir)
    return analytics.operator_stats(t.claim_expenses, t.plan_operators)


def rank_operator_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-operator statistics ranked by total."""
    t = _t(spark, tables_dir)
    return analytics.rank_operator_stats(analytics.operator_stats(t.claim_expenses, t.plan_operators))


# Search and histories ---------------------------------------------------------------------


def search_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators whose legal name contains 'saude'."""
    return lookup.search_operators(_t(spark, tables_dir).plan_operators)


def page_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first page of the operator listing."""
    return lookup.page_operators(_t(spark, tables_dir).plan_operators)


def lookup_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details of operator 41307."""
    return lookup.lookup_operator(_t(spark, tables_dir).plan_operators)


def operator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator 41307's name and expense history."""
    t = _t(spark, tables_dir)
    return lookup.operator_history(t.claim_expenses, t.plan_operators)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every operator's expense rows numbered newest first."""
    return lookup.order_history(_t(spark, tables_dir).claim_expenses)


def to_document_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History documents per registered operator in pages of at most 10,000 entries."""
    t = _t(spark, tables_dir)
    return lookup.to_document_pages(t.claim_expenses, t.plan_operators)


def to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON history document per registered operator."""
    t = _t(spark, tables_dir)
    return lookup.to_documents(t.claim_expenses, t.plan_operators)


# Statement files and consolidation -------------------------------------------------------


def _consolidation(spark: SparkSession, tables_dir: str):
    t = _t(spark, tables_dir)
    return consolidation_plan.consolidate(t.statement_archives, t.statement_files, t.ledger_lines)


def select_period_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive chosen per storage root and period, 2019 to 2024, and periods without one."""
    return archives.select_period_archives(_t(spark, tables_dir).statement_archives)


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every stored ZIP archive, corrupt and empty archives reported."""
    t = _t(spark, tables_dir)
    return archives.expand_archives(t.statement_archives, t.statement_files)


def derive_period_from_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period each statement file's name declares."""
    t = _t(spark, tables_dir)
    return archives.derive_period_from_file(t.statement_archives, t.statement_files)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical spelling of every header name."""
    return ledger.normalize_headers(_t(spark, tables_dir).statement_files)


def select_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns bound to roles by keyword, per file."""
    return ledger.select_by_keyword(_t(spark, tables_dir).statement_files)


def scan_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV ledger line aligned to its header; unreadable files and dropped lines per file are written under the shared folder."""
    t = _t(spark, tables_dir)
    out = fresh_dir(spark, "ledger-scan")
    statements.dropped_line_counts(t.statement_files, t.ledger_lines).write.parquet(f"{out}/dropped_lines")
    statements.skipped_files(t.statement_files).write.parquet(f"{out}/unreadable_files")
    return ledger.scan_ledgers(t.statement_files, t.ledger_lines)


def tag_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger line tagged with its file name and archive."""
    t = _t(spark, tables_dir)
    return ledger.tag_source_file(t.statement_archives, t.statement_files, t.ledger_lines)


def filter_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines that record insured events or claims."""
    t = _t(spark, tables_dir)
    return ledger.filter_claims(t.statement_files, t.ledger_lines)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration text of ledger lines as integer ids."""
    t = _t(spark, tables_dir)
    return ledger.coerce_numeric(t.statement_files, t.ledger_lines)


def parse_br_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount fields of ledger lines parsed from Brazilian notation."""
    t = _t(spark, tables_dir)
    return ledger.parse_br_amounts(t.statement_files, t.ledger_lines)


def amounts_by_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number format of every amount column, the evidence for it and its total; every line's amounts
    as read that way are written under the shared folder."""
    t = _t(spark, tables_dir)
    out = fresh_dir(spark, "amounts")
    number_formats.amount_formats(t.statement_files, t.ledger_lines).write.parquet(f"{out}/formats")
    formats = spark.read.parquet(f"{out}/formats")
    number_formats.amounts_by_format(t.statement_files, t.ledger_lines, formats).write.parquet(f"{out}/amounts")
    return formats


def validate_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every ledger line against its header and the number rules; accepted and
    quarantined lines and per-file counts are written under the shared folder."""
    t = _t(spark, tables_dir)
    written = ledger.write_validation(ledger.validated_lines(t.statement_files, t.ledger_lines), fresh_dir(spark, "validation"))
    return spark.read.parquet(written["lines"]).select("file_id", "line_no", "status")


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once for the same period."""
    t = _t(spark, tables_dir)
    return ledger.duplicate_lines_report(t.statement_archives, t.statement_files, t.ledger_lines)


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after each quarter its statement files landed."""
    t = _t(spark, tables_dir)
    return ledger.arrival_lag(t.statement_archives, t.statement_files)


def consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated ledger of claim lines with parsed amounts; the ledger text and the
    period, skipped-file and corrupt-archive reports are written under the shared folder."""
    c = _consolidation(spark, tables_dir)
    written = consolidation_plan.write_consolidation(c, fresh_dir(spark, "consolidation"))
    if "ledger_parquet" in written:
        return spark.read.parquet(written["ledger_parquet"])
    return c.ledger


def distinct_operator_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct operator ids of the consolidated ledger."""
    return warehouse.distinct_operator_ids(_consolidation(spark, tables_dir).ledger)


def placeholder_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A deterministic stand-in registry for every id of the consolidated ledger."""
    stand_in = warehouse.placeholder_registry(_consolidation(spark, tables_dir).ledger).persist()
    registry_io.write_registry(stand_in, fresh_dir(spark, "placeholder-registry"), columns=stand_in.columns)
    return stand_in


def reconcile_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report totals against load totals per registration."""
    return warehouse.reconcile_report_totals(_consolidation(spark, tables_dir).ledger)


def conform_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated claim lines as expense fact rows."""
    return warehouse.conform_expenses(_consolidation(spark, tables_dir))


def conform_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry export as operator dimension rows."""
    ops = warehouse.conform_operators(_t(spark, tables_dir).registry_rows)
    if ops is None:
        reason = spark.createDataFrame([("the registry export has no key or name column",)], "reason string")
        reason.write.parquet(fresh_dir(spark, "registry-not-loaded"))
        return spark.createDataFrame([], OPERATORS_SCHEMA)
    return ops


def enrich_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated claim lines with registry name and state."""
    t = _t(spark, tables_dir)
    return report.enrich_expenses(_consolidation(spark, tables_dir).ledger, t.registry_rows)


def aggregate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked per-operator report of positive claim expenses."""
    t = _t(spark, tables_dir)
    ranked = report.aggregate_report(_consolidation(spark, tables_dir).ledger, t.registry_rows).persist()
    delimited.write_report(ranked, fresh_dir(spark, "report"))
    return ranked


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each ingest and load stage."""
    t = _t(spark, tables_dir)
    return warehouse.stage_counts(_consolidation(spark, tables_dir), t.registry_rows)


def union_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines of all layouts stacked by column name."""
    return consolidation_plan.union_ledgers(_consolidation(spark, tables_dir))


# Registry, sketches, forecasts and restatements --------------------------------------------


def registry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and malformed values per registry column."""
    return registry.registry_quality_report(_t(spark, tables_dir).registry_rows)


def merge_operator_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert classification of every operator id of the export and the dimension."""
    t = _t(spark, tables_dir)
    conformed = warehouse.conform_operators(t.registry_rows)
    if conformed is None:
        raise ValueError("the registry export has no key or name column")

    merge = registry.merge_operator_registry(conformed, t.plan_operators).persist()
    out = fresh_dir(spark, "operator-merge")
    registry.write_merge(merge, conformed, t.plan_operators, f"{out}/dimension", f"{out}/quarantine")
    return merge.select("operator_id", "action", "legal_name")


def operator_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration numbers grouped into companies by shared tax numbers."""
    return registry.operator_identity_groups(_t(spark, tables_dir).registry_rows)


def approx_distinct_operators_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct operators per year and quarter."""
    return sketches.approx_distinct_operators_by_period(_t(spark, tables_dir).claim_expenses)


def approx_amount_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quantiles per state of registered operators."""
    t = _t(spark, tables_dir)
    return sketches.approx_amount_quantiles_by_state(t.claim_expenses, t.plan_operators)


def approx_top_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators holding the most expense rows."""
    return sketches.approx_top_operators(_t(spark, tables_dir).claim_expenses)


def forecast_operator_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-quarter expense forecast per operator."""
    return forecast.forecast_operator_expense(_t(spark, tables_dir).claim_expenses)


def upsert_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claim total per operator and quarter after restatements."""
    t = _t(spark, tables_dir)
    updates = restatements.restatement_totals(t.statement_archives, t.statement_files, t.ledger_lines)
    current = restatements.upsert_current_table(spark, fresh_dir(spark, "current-totals"), updates)
    return current.drop("landed_at")


def restated_lines_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines booked in the quarter they are dated in, and the later file that replaces each."""
    t = _t(spark, tables_dir)
    return development.book_restated_lines(t.statement_archives, t.statement_files, t.ledger_lines)


def claims_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each quarter's claim total changed as statements arrived."""
    t = _t(spark, tables_dir)
    return development.claims_development(t.statement_archives, t.statement_files, t.ledger_lines)


def balance_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's movement in a quarter, and whether it opened where the last one closed."""
    t = _t(spark, tables_dir)
    return balances.balance_rollforward(t.statement_archives, t.statement_files, t.ledger_lines)


def ultimate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quarter's claims are expected to come to once all statements are in."""
    return development.ultimate_claims(claims_development(spark, tables_dir))


def account_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing balances at every level of the chart of accounts, per quarter."""
    return balances.account_tree(balance_rollforward(spark, tables_dir))


def loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's claims against its premium income, per quarter."""
    t = _t(spark, tables_dir)
    return ratios.loss_ratio(t.statement_archives, t.statement_files, t.ledger_lines)


def expense_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense totals for every combination of state, modality, year and quarter."""
    t = _t(spark, tables_dir)
    return cube.expense_cube(t.claim_expenses, t.plan_operators)


def missing_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of quarters in which a registered operator filed no expenses."""
    t = _t(spark, tables_dir)
    return coverage.missing_quarters(t.claim_expenses, t.plan_operators)


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense rows with a strictly positive amount."""
    return analytics.filter_positive(_t(spark, tables_dir).claim_expenses)


def format_br_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense amounts rendered as Brazilian currency text."""
    e = _t(spark, tables_dir).claim_expenses
    return e.select("amount", amounts.format_br_amount("amount").alias("amount_text"))


# Publishing, loading and the whole refresh -------------------------------------------------


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the loaded dimension and fact as replaceable tables; rows per partition."""
    t = _t(spark, tables_dir)
    written = warehouse.publish_tables(spark, t.plan_operators, t.claim_expenses, fresh_dir(spark, "warehouse"))
    return warehouse.partition_counts(spark, written)


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the consolidated ledger and the registry into the star schema; the published facts."""
    t = _t(spark, tables_dir)
    loaded = warehouse.load_warehouse(spark, _consolidation(spark, tables_dir), t.registry_rows, fresh_dir(spark, "warehouse"))
    return loaded["expenses"]


def load_dated_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star schema with the period each statement file declares; the published facts."""
    t = _t(spark, tables_dir)
    periods = archives.derive_period_from_file(t.statement_archives, t.statement_files)
    target = fresh_dir(spark, "warehouse")
    return warehouse.load_warehouse(spark, _consolidation(spark, tables_dir), t.registry_rows, target, periods)["expenses"]


def reload_quarter(spark: SparkSession, tables_dir: str, year: int = 2023, quarter: str = "3T") -> DataFrame:
    """Publish the loaded facts, then reload one quarter of them from stored statements; all facts."""
    t = _t(spark, tables_dir)
    target = fresh_dir(spark, "warehouse")
    warehouse.publish_tables(spark, None, t.claim_expenses, target)
    periods = archives.derive_period_from_file(t.statement_archives, t.statement_files)
    stored = warehouse.dated_expenses(_consolidation(spark, tables_dir), periods)
    warehouse.reload_quarter(spark, stored, target, year, quarter)
    return warehouse.current_expenses(spark, target)


def expenses_as_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every expense under the operator name and state of its quarter, from three registry exports merged one
    after another: the loaded dimension, the raw export from mid-2021 on, and the dimension again from 2023 on."""
    t = _t(spark, tables_dir)
    target = fresh_dir(spark, "warehouse")
    exports = [(2019, 1, t.plan_operators), (2021, 3, conform_operators(spark, tables_dir)), (2023, 2, t.plan_operators)]
    for year, quarter, export in exports:
        history = registrations.merge_into_history(spark, target, export, year * 4 + quarter - 1)
    return registrations.expenses_as_registered(t.claim_expenses, history)


def trailing_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean and spread of each operator's expenses over the last four quarters, for every quarter."""
    figures = trailing.store_quarter_figures(spark, fresh_dir(spark, "warehouse"), _t(spark, tables_dir).claim_expenses)
    return trailing.trailing_year_stats(figures)


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate, report and load in order, resumable; the stage counts."""
    t = _t(spark, tables_dir)
    return refresh.refresh_all(spark, t.statement_archives, t.statement_files, t.ledger_lines, t.registry_rows, fresh_dir(spark, "refresh"))


# Consolidation audits --------------------------------------------------------------------


def skipped_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement files that add no lines to the consolidation, and why."""
    return _consolidation(spark, tables_dir).skipped


def overlong_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped per ledger file for having more fields than the header."""
    t = _t(spark, tables_dir)
    return statements.dropped_line_counts(t.statement_files, t.ledger_lines)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per ledger file and validation status."""
    return ledger.validation_summary(validate_ledger_lines(spark, tables_dir))


def line_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger line's period from its DATA field next to its file's declared period."""
    t = _t(spark, tables_dir)
    return ledger.line_periods(t.statement_archives, t.statement_files, t.ledger_lines)


def restated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated in the quarter before their file's, per operator and file period."""
    t = _t(spark, tables_dir)
    return ledger.restated_lines_report(t.statement_archives, t.statement_files, t.ledger_lines)


def claims_by_account_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines and totals per account code and file period."""
    t = _t(spark, tables_dir)
    return ledger.claims_by_account_code(t.statement_archives, t.statement_files, t.ledger_lines)
