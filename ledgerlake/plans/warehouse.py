"""Loading the star schema: the operator dimension from the registry export, the expense fact
from the consolidated ledger, their publication as replaceable Parquet tables, and the audit
figures of a load.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.keys import coerce_id, whole_number_text
from ledgerlake.functions.text import NAME_KEYWORDS, STATE_KEYWORDS, REGISTRATION_KEYWORDS
from ledgerlake.operators.analytics import UNKNOWN_STATE, top_operators
from ledgerlake.operators.numbering import number_rows
from ledgerlake.plans.consolidate import Consolidation, consolidate, first_with
from ledgerlake.plans.report import bind_columns
from ledgerlake.sources.archives import derive_period_from_file
from ledgerlake.sources.statements import per_file_side
from ledgerlake.tables import EXPENSES_SCHEMA, OPERATORS_SCHEMA, QUARTER_FIGURES_SCHEMA, Tables

# Rows per published fact file at most; with the rebalance before the write, each partition
# of the fact is spread over evenly sized files even when one quarter holds most rows.
MAX_RECORDS_PER_FILE = 5_000_000

# How an empty quarter is written as a partition value.
EMPTY_QUARTER = "__empty__"

PUBLISHED_SCHEMAS = {"operators": OPERATORS_SCHEMA, "expenses": EXPENSES_SCHEMA, "quarter_figures": QUARTER_FIGURES_SCHEMA}

# One row per complete version of a published table. A version that names a quarter replaces only
# that quarter of the one before it.
VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.StringType()),
    ]
)

DEFAULT_YEAR = 2023
DEFAULT_QUARTER = "1T"
FACT_DESCRIPTION = "DESPESA ASSISTENCIAL"
DEFAULT_TAX_ID = "000000"
DEFAULT_MODALITY = "Desconhecida"

# States given to stand-in operators, picked by a hash of the id.
PLACEHOLDER_STATES = ["SP", "RJ", "MG", "RS", "SC", "PR", "BA", "PE"]
PLACEHOLDER_MODALITY = "Cooperativa Médica"


def _exact_column(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.strip().upper() == name.upper():
            return c
    return None


def conform_operators(registry: DataFrame) -> DataFrame | None:
    """A raw registry export mapped onto the five dimension columns, or None when it has no
    key or name column.

    Key (``REG``, ``CD_OPS``), name (``RAZAO``, ``NOME``, ``DENOMINACAO``) and state (``UF``,
    ``ESTADO``) bind by keyword in column order; tax id and modality are the columns named
    ``CNPJ`` and ``Modalidade``. Defaults apply only to absent columns; cells stay as stored
    and rows are not deduplicated.
    """
    key = bind_columns(registry, REGISTRATION_KEYWORDS)
    name = bind_columns(registry, NAME_KEYWORDS)
    if key is None or name is None:
        return None
    state = bind_columns(registry, STATE_KEYWORDS)
    tax = _exact_column(registry, "CNPJ")
    modality = _exact_column(registry, "Modalidade")

    def cell(c: str | None, default: str) -> F.Column:
        return F.col(f"`{c}`").cast("string") if c else F.lit(default)

    return registry.select(
        coerce_id(F.col(f"`{key}`")).alias("operator_id"),
        cell(tax, DEFAULT_TAX_ID).alias("tax_id"),
        F.col(f"`{name}`").cast("string").alias("legal_name"),
        cell(state, UNKNOWN_STATE).alias("state"),
        cell(modality, DEFAULT_MODALITY).alias("modality"),
    )


def conform_expenses(
    consolidation: Consolidation, file_periods: DataFrame | None = None, keep_keys: bool = False
) -> DataFrame:
    """Consolidated claim lines mapped onto the expense fact.

    The year is the first union column containing ``ANO`` read as a whole number (2023 when
    none does), the quarter the first containing ``TRIMESTRE`` or ``TRI`` as text ('1T' when
    none does); substring matches misfire on purpose (``TIPO_PLANO`` is a year column).
    Every description becomes ``DESPESA ASSISTENCIAL``.

    With ``file_periods`` (``derive_period_from_file`` output: file_id, year, quarter) a line
    takes the period its file's name declares instead, and the rule above only where the
    name declares none, so facts stop defaulting to the 2023 first quarter. ``keep_keys``
    keeps each fact's line key (file_id, line_no) in front, for audits.
    """
    cols = consolidation.union_columns
    has_year = first_with(cols, ("ANO",)) is not None
    has_quarter = first_with(cols, ("TRIMESTRE", "TRI")) is not None
    c = consolidation.lines
    year = whole_number_text("year_text") if has_year else F.lit(DEFAULT_YEAR)
    quarter = F.col("quarter_text") if has_quarter else F.lit(DEFAULT_QUARTER)
    if file_periods is not None:
        declared = file_periods.select(
            "file_id", F.col("year").alias("_file_year"), F.col("quarter").alias("_file_quarter")
        )
        c = c.join(declared, "file_id", "left")
        named = F.col("_file_year").isNotNull()
        year = F.when(named, F.col("_file_year")).otherwise(year)
        quarter = F.when(named, F.col("_file_quarter")).otherwise(quarter)
    keys = ["file_id", "line_no"] if keep_keys else []
    return c.select(
        *keys,
        coerce_id("registration").alias("operator_id"),
        year.cast("int").alias("year"),
        quarter.cast("string").alias("quarter"),
        "amount",
        F.lit(FACT_DESCRIPTION).alias("description"),
        "source_file",
    )


def dated_expenses(consolidation: Consolidation, file_periods: DataFrame) -> DataFrame:
    """Consolidated claim lines as facts of the period that their file's name declares, with
    NULL year and quarter where it declares none; year and quarter columns have no say.

    ``file_periods`` is the output of ``derive_period_from_file``.
    """
    facts = conform_expenses(consolidation, keep_keys=True).drop("year", "quarter")
    periods = per_file_side(file_periods.select("file_id", "year", "quarter"))
    return facts.join(periods, "file_id", "left").select(*EXPENSES_SCHEMA.fieldNames())


def distinct_operator_ids(consolidated: DataFrame) -> DataFrame:
    """Distinct coerced ids of the consolidated ledger; NULL is one value of its own."""
    return consolidated.select(coerce_id("registration").alias("operator_id")).distinct()


def placeholder_registry(consolidated: DataFrame) -> DataFrame:
    """A deterministic stand-in registry: one row per distinct id, so every key matches.

    Ids are numbered from 0 in ascending order with NULL last; the state is picked by the
    first 8 hex digits of the MD5 of the id's text, so reruns give the same registry.
    """
    ids = distinct_operator_ids(consolidated)
    numbered = number_rows(ids, [F.col("operator_id").asc_nulls_last()], name="_n")
    i = F.col("_n") - 1
    h = F.conv(F.substring(F.md5(F.coalesce(F.col("operator_id").cast("string"), F.lit(""))), 1, 8), 16, 10).cast("bigint")
    states = F.array(*[F.lit(s) for s in PLACEHOLDER_STATES])
    return numbered.select(
        F.col("operator_id").alias("registro_ans"),
        F.concat(F.lit("OPERADORA TESTE "), (i + 1).cast("string"), F.lit(" LTDA")).alias("razao_social"),
        F.concat(F.lit("00.000.000/"), (i + 1000).cast("string"), F.lit("-00")).alias("cnpj"),
        F.element_at(states, (h % len(PLACEHOLDER_STATES) + 1).cast("int")).alias("uf"),
        F.lit(PLACEHOLDER_MODALITY).alias("modalidade"),
    )


def reconcile_report_totals(consolidated: DataFrame) -> DataFrame:
    """Per coerced id: the total the report counts (positive amounts) against the one the
    load counts (all parsed amounts), and the lines the report drops."""
    c = consolidated.select(coerce_id("registration").alias("operator_id"), "amount")
    g = c.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("report_total"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("load_total"),
        F.count(F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit(1))).alias("dropped_lines"),
    )
    return g.withColumn("difference", (F.col("report_total") - F.col("load_total")).cast("decimal(38,2)"))


def stage_counts(consolidation: Consolidation, registry: DataFrame) -> DataFrame:
    """Audit rows: consolidated lines, distinct keys (NULL counted once), operators and
    expenses loaded.

    Lines and keys come from one pass over the consolidated lines (a partial count per key,
    then a count of keys); the fact has one row per line, so its count is the line count.
    """
    spark = consolidation.lines.sparkSession
    per_key = consolidation.ledger.groupBy(coerce_id("registration").alias("k")).agg(F.count(F.lit(1)).alias("_n"))
    ledger = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("lines"), F.count(F.lit(1)).alias("keys"))
    pairs = ledger.select(
        F.explode(
            F.array(
                F.struct(F.lit("consolidated").alias("stage"), F.col("lines").alias("rows")),
                F.struct(F.lit("distinct_keys").alias("stage"), F.col("keys").alias("rows")),
                F.struct(F.lit("expenses_loaded").alias("stage"), F.col("lines").alias("rows")),
            )
        ).alias("s")
    ).select("s.*")
    ops = conform_operators(registry)
    if ops is not None:
        loaded = ops.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("operators_loaded").alias("stage"), "rows")
    else:
        loaded = spark.createDataFrame([("operators_loaded", 0)], "stage string, rows bigint")
    return pairs.unionByName(loaded)


def published_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """Stage counts of a load, read from the published tables themselves; 0 for a table that was not written."""

    def published(name: str, schema: T.StructType) -> DataFrame:
        return read_published(spark, written[name], name) if name in written else spark.createDataFrame([], schema)

    per_key = published("expenses", EXPENSES_SCHEMA).groupBy("operator_id").agg(F.count(F.lit(1)).alias("_n"))
    loaded = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("lines"), F.count(F.lit(1)).alias("keys"))
    stages = {"consolidated": "lines", "distinct_keys": "keys", "expenses_loaded": "lines"}
    pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(c).alias("rows")) for s, c in stages.items()]))
    operators = published("operators", OPERATORS_SCHEMA).agg(F.count(F.lit(1)).alias("rows"))
    return loaded.select(pairs.alias("s")).select("s.*").unionByName(operators.select(F.lit("operators_loaded").alias("stage"), "rows"))


class PublishError(RuntimeError):
    """Some tables could not be published. ``written`` has the paths of those that were."""

    def __init__(self, errors: dict[str, Exception], written: dict[str, str]):
        super().__init__("; ".join(f"{name}: {error}" for name, error in errors.items()))
        self.errors, self.written = errors, written


def published_versions(spark: SparkSession, warehouse: str, table: str) -> list[Row]:
    """The complete versions of a published table, newest first: one small row per publication."""
    try:
        log = spark.read.schema(VERSIONS_SCHEMA).parquet(os.path.join(warehouse, "_versions", table))
    except AnalysisException:
        return []
    return log.orderBy(F.desc("version")).collect()


def current_version(spark: SparkSession, warehouse: str, table: str) -> tuple[int, str | None]:
    """Number and path of the newest complete version of a published table; ``(0, None)`` before the first.

    After a reload that is the reloaded quarter alone; ``current_expenses`` reads all facts."""
    versions = published_versions(spark, warehouse, table)
    return (versions[0].version, versions[0].path) if versions else (0, None)


def record_versions(spark: SparkSession, warehouse: str, table: str, versions: list[tuple]) -> None:
    """Make complete versions of a table known to its readers, all at once."""
    log = spark.createDataFrame(versions, VERSIONS_SCHEMA).coalesce(1)
    log.write.mode("append").parquet(os.path.join(warehouse, "_versions", table))


def write_by_quarter(rows: DataFrame, path: str, table: str = "expenses") -> None:
    """Write rows of a published table into a new folder, partitioned by year and quarter."""
    # a folder name cannot be empty, and NULL has one of its own
    quarter = F.when(F.col("quarter") == "", EMPTY_QUARTER).otherwise(F.col("quarter"))
    rows = rows.select(*PUBLISHED_SCHEMAS[table].fieldNames()).withColumn("quarter", quarter)
    rows = rows.hint("rebalance", "year", "quarter").write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    rows.partitionBy("year", "quarter").parquet(path)


def version_path(warehouse: str, table: str, version: int) -> str:
    return os.path.join(warehouse, table, f"version-{version}-{uuid.uuid4().hex[:12]}")


def publish_tables(
    spark: SparkSession, operators: DataFrame | None, expenses: DataFrame | None, warehouse: str
) -> dict[str, str]:
    """Publish the dimension and the fact as Parquet tables under ``warehouse``, each
    replacing its previous version in full, the fact partitioned by year and quarter, and
    register both as temporary views ``operators`` and ``expenses``.

    Every version is a folder of its own, and readers find it through ``current_version``, which
    learns of it only when it is complete: a failed write leaves the version before it in place.

    The fact is rebalanced on its partition columns before the write: adaptive execution
    coalesces small partitions and splits large ones, so every (year, quarter) folder gets a
    few well-sized files instead of one file per task and partition.

    Both tables are tried; if one fails, ``PublishError`` says so after the other is published.
    The paths of the tables written are returned.
    """
    written: dict[str, str] = {}
    errors: dict[str, Exception] = {}
    for name, table in (("operators", operators), ("expenses", expenses)):
        if table is None:
            continue
        try:
            version = current_version(spark, warehouse, name)[0] + 1
            path = version_path(warehouse, name, version)
            if name == "operators":
                table.select(*OPERATORS_SCHEMA.fieldNames()).write.parquet(path)
            else:
                write_by_quarter(table, path)
            record_versions(spark, warehouse, name, [(version, path, None, None)])
            written[name] = path
        except Exception as exc:  # the other table is still published
            errors[name] = exc
    for name, path in written.items():
        read_published(spark, path, name).createOrReplaceTempView(name)
    if errors:
        raise PublishError(errors, written)
    return written


def read_published(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A published table read back with its declared schema (partition columns typed)."""
    schema = PUBLISHED_SCHEMAS[table]
    rows = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if table != "operators":
        rows = rows.withColumn("quarter", F.when(F.col("quarter") == EMPTY_QUARTER, "").otherwise(F.col("quarter")))
    return rows


def current_rows(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A table published by quarter as it is now: the last full version, with each quarter that was
    replaced since read from its newest version. Filters on the quarter skip whole folders."""
    parts, replaced = [], F.lit(False)
    for version in published_versions(spark, warehouse, table):
        rows = read_published(spark, version.path, table)
        if version.year is None:
            parts.append(rows.where(~replaced))
            break
        own = F.coalesce((F.col("year") == version.year) & (F.col("quarter") == version.quarter), F.lit(False))
        parts.append(rows.where(own & ~replaced))
        replaced = replaced | own
    if not parts:
        return spark.createDataFrame([], PUBLISHED_SCHEMAS[table])
    return reduce(DataFrame.unionByName, parts)


def current_expenses(spark: SparkSession, warehouse: str) -> DataFrame:
    """The published facts as they are now, reloaded quarters included."""
    return current_rows(spark, warehouse, "expenses")


def replace_quarters(spark: SparkSession, warehouse: str, table: str, rows: DataFrame, quarters: list[tuple[int, str]] | None) -> None:
    """Publish ``rows`` in place of what the table had for ``quarters``, or of the whole table if None.

    ``rows`` has no other quarters. One without rows becomes empty; the stored data of all others stay as they are.
    """
    version = current_version(spark, warehouse, table)[0] + 1
    path = version_path(warehouse, table, version)
    write_by_quarter(rows, path, table)
    replaced = [(None, None)] if quarters is None else quarters
    if replaced:
        record_versions(spark, warehouse, table, [(version, path, *quarter) for quarter in replaced])


def reload_quarter(spark: SparkSession, facts: DataFrame, warehouse: str, year: int, quarter: str) -> int:
    """Replace one quarter of the published facts by the rows that ``facts`` has for it.

    Only that quarter is written, as a new version; all others stay as they are. Without rows
    for the quarter nothing changes. The number of rows loaded is returned and recorded under
    ``reloads`` in the warehouse.
    """
    version = current_version(spark, warehouse, "expenses")[0] + 1
    path = version_path(warehouse, "expenses", version)
    write_by_quarter(facts.where((F.col("year") == year) & (F.col("quarter") == quarter)), path)
    try:
        loaded = spark.read.schema(EXPENSES_SCHEMA).parquet(path).count()
    except AnalysisException:  # nothing was written
        loaded = 0
    if loaded:
        record_versions(spark, warehouse, "expenses", [(version, path, year, quarter)])
    status = "replaced" if loaded else "no lines in storage, previous rows kept"
    report = spark.createDataFrame([(year, quarter, loaded, status)], "year int, quarter string, rows bigint, status string")
    report.coalesce(1).write.mode("append").parquet(os.path.join(warehouse, "reloads"))
    return loaded


def partition_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per published partition: table, year, quarter (NULL for the dimension) and
    row count."""
    parts = []
    if "operators" in written:
        ops = read_published(spark, written["operators"], "operators")
        parts.append(
            ops.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("operators").alias("table"),
                F.lit(None).cast("int").alias("year"),
                F.lit(None).cast("string").alias("quarter"),
                "rows",
            )
        )
    if "expenses" in written:
        exp = read_published(spark, written["expenses"], "expenses")
        parts.append(
            exp.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("expenses").alias("table"), "year", "quarter", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(
    spark: SparkSession,
    consolidation: Consolidation,
    registry: DataFrame,
    warehouse: str,
    file_periods: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Load the consolidated ledger and the registry into the star schema under
    ``warehouse``: publish both tables, record the stage counts next to them and run the
    top-operators smoke check on what was loaded. Rerunning replaces everything, so it gives
    the same tables. If a table cannot be written, the counts still are, and ``PublishError``
    follows. With ``file_periods`` the facts are dated as ``dated_expenses`` does.
    """
    ops = conform_operators(registry)
    facts = conform_expenses(consolidation) if file_periods is None else dated_expenses(consolidation, file_periods)
    failed = None
    try:
        written = publish_tables(spark, ops, facts, warehouse)
    except PublishError as error:
        written, failed = error.written, error
    counts = published_counts(spark, written)
    counts.write.mode("overwrite").parquet(os.path.join(warehouse, "stage_counts"))
    if failed is not None:
        raise failed
    out = {"stage_counts": spark.read.parquet(os.path.join(warehouse, "stage_counts"))}
    if "expenses" in written:
        out["expenses"] = read_published(spark, written["expenses"], "expenses")
    if "operators" in written:
        out["operators"] = read_published(spark, written["operators"], "operators")
    if "expenses" in out and "operators" in out:
        out["top_operators"] = top_operators(out["expenses"], out["operators"])
    return out


#: Tables that a job reads from a loaded warehouse, by their names in a tables folder.
LOADED = {"plan_operators": "operators", "claim_expenses": "expenses"}


def loaded_warehouse(tables_dir: str) -> str:
    """The warehouse that belongs to a tables folder."""
    return os.path.join(tables_dir, "warehouse")


class LoadedTables(Tables):
    """The tables of one folder; those of the star schema that it lacks come from its loaded warehouse, as they are now."""

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return super().__getattr__(name)
        except AnalysisException:
            target = loaded_warehouse(self.folder)
            if name not in LOADED or not current_version(self.spark, target, LOADED[name])[0]:
                raise
            return current_rows(self.spark, target, LOADED[name])


def load_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Load the statements and the registry of a tables folder into its warehouse, dated by statement file."""
    t = Tables(spark, tables_dir)
    periods = derive_period_from_file(t.statement_archives, t.statement_files)
    ledger = consolidate(t.statement_archives, t.statement_files, t.ledger_lines)
    return load_warehouse(spark, ledger, t.registry_rows, loaded_warehouse(tables_dir), periods)
