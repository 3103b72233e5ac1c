"""Registry checks: column quality of the export, its merge into the operator dimension, and
company identity groups linked by tax number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import coerce_id
from ledgerlake.plans.consolidate_sql import CONFORM_OPERATORS_SQL, sql_coerce_id
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.tables import REGISTRY_COLUMNS

# The 27 Brazilian state codes (26 states and the Federal District).
BRAZILIAN_STATES = [
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
]

ATTRIBUTES = ["tax_id", "legal_name", "state", "modality"]


def _valid_date(c: F.Column) -> F.Column:
    iso = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    br = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & F.try_to_date(c, "dd/MM/yyyy").isNotNull()
    return iso | br


RULES = {
    "registro_ans": lambda c: F.trim(c).rlike(r"^[0-9]+$"),
    "cnpj": lambda c: F.regexp_replace(c, r"[./-]", "").rlike(r"^[0-9]{14}$"),
    "uf": lambda c: F.upper(F.trim(c)).isin(*BRAZILIAN_STATES),
    "data_registro_ans": _valid_date,
}


def registry_quality_report(registry: DataFrame) -> DataFrame:
    """Per registry column: NULL cells, blank cells and non-blank cells failing the column's
    rule; plus a ``_key_`` row counting registrations (coerced) found on more than one row.

    All column checks are one aggregation over the export; the key check is a second one.
    """
    aggs = []
    for name in REGISTRY_COLUMNS:
        c = F.col(name)
        blank = c.isNotNull() & (F.trim(c) == "")
        rule = RULES.get(name)
        bad = (c.isNotNull() & ~blank & ~rule(c)) if rule else F.lit(False)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{name}__nulls"),
            F.count(F.when(blank, 1)).alias(f"{name}__blanks"),
            F.count(F.when(bad, 1)).alias(f"{name}__invalid"),
        ]
    wide = registry.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("column"),
                F.col(f"{n}__nulls").alias("nulls"),
                F.col(f"{n}__blanks").alias("blanks"),
                F.col(f"{n}__invalid").alias("invalid"),
            )
            for n in REGISTRY_COLUMNS
        ]
    )
    per_column = wide.select(F.explode(rows).alias("r")).select("r.*")
    repeated = (
        registry.select(coerce_id("registro_ans").alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("invalid"))
        .select(F.lit("_key_").alias("column"), F.lit(0).cast("bigint").alias("nulls"),
                F.lit(0).cast("bigint").alias("blanks"), "invalid")
    )
    return per_column.unionByName(repeated)


def _side(df: DataFrame) -> DataFrame:
    """Per non-NULL id: the number of distinct attribute tuples and the smallest one."""
    per_tuple = df.where(F.col("operator_id").isNotNull()).groupBy("operator_id", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("_c"))
    return per_tuple.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*ATTRIBUTES)).alias("t")
    )


def merge_operator_registry(conformed_registry: DataFrame, dimension: DataFrame) -> DataFrame:
    """Classify each operator id of the export or the dimension for an upsert.

    ``conflict`` when either side has more than one distinct attribute tuple for the id,
    else ``insert`` (export only), ``kept`` (dimension only), ``unchanged`` (equal tuples,
    NULL equal to NULL) or ``update``. The tuple that the merged dimension keeps is returned
    as ``tuple``; ``legal_name`` is the export's for inserts and updates, the dimension's for
    kept and unchanged ids, and NULL for conflicts. Both sides are bounded by the operator
    universe; the full outer join shuffles them on the id.
    """
    r = _side(conformed_registry).select("operator_id", F.col("n").alias("rn"), F.col("t").alias("rt"))
    d = _side(dimension).select("operator_id", F.col("n").alias("dn"), F.col("t").alias("dt"))
    j = r.join(d, "operator_id", "full")
    same = None
    for a in ATTRIBUTES:
        eq = F.col(f"rt.{a}").eqNullSafe(F.col(f"dt.{a}"))
        same = eq if same is None else same & eq
    action = (
        F.when((F.col("rn") > 1) | (F.col("dn") > 1), F.lit("conflict"))
        .when(F.col("dn").isNull(), F.lit("insert"))
        .when(F.col("rn").isNull(), F.lit("kept"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    keep = F.when(action.isin("insert", "update"), F.col("rt")).when(action.isin("kept", "unchanged"), F.col("dt"))
    return j.select("operator_id", action.alias("action"), keep.alias("tuple")).select(
        "operator_id", "action", F.col("tuple.legal_name").alias("legal_name"), "tuple"
    )


def merged_dimension(merge: DataFrame) -> DataFrame:
    """The dimension after the upsert: one row per id that is not in conflict."""
    return merge.where(F.col("action") != "conflict").select("operator_id", *[F.col(f"tuple.{a}").alias(a) for a in ATTRIBUTES])


def conflicting_rows(merge: DataFrame, conformed_registry: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every row of either side whose id is in conflict, tagged with its side, for review."""
    ids = merge.where(F.col("action") == "conflict").select("operator_id")
    reg = conformed_registry.join(ids, "operator_id", "left_semi").withColumn("side", F.lit("registry"))
    dim = dimension.select("operator_id", *ATTRIBUTES).join(ids, "operator_id", "left_semi").withColumn("side", F.lit("dimension"))
    return reg.unionByName(dim)


def known_dimension(merged: DataFrame, quarantined: DataFrame) -> DataFrame:
    """What the next merge compares an export with: the merged dimension and the dimension's own
    rows in quarantine, so that an id in conflict stays known until someone settles it."""
    columns = ["operator_id", *ATTRIBUTES]
    return merged.select(*columns).unionByName(quarantined.where(F.col("side") == "dimension").select(*columns))


def write_merge(merge: DataFrame, conformed_registry: DataFrame, dimension: DataFrame, target: str, quarantine: str) -> None:
    """Write the merged dimension to ``target`` and the conflicting rows to ``quarantine``, each
    replacing its previous version. Merging the same export again into ``known_dimension`` of
    both changes nothing."""
    merged_dimension(merge).write.mode("overwrite").parquet(target)
    conflicting_rows(merge, conformed_registry, dimension).write.mode("overwrite").parquet(quarantine)


def operator_identity_groups(registry: DataFrame) -> DataFrame:
    """Registration numbers grouped into companies: two ids are linked when rows carrying
    them share a tax number (digits of the CNPJ), and groups are the connected components.

    Runs as iterated minimum-label propagation over the id-tax links with pointer jumping
    (each id also takes its label's label), which halves path lengths every round. Each
    round is a few joins and partial aggregations over the links, bounded by the registry;
    its result is checkpointed to the shared folder so lineage stays short and a lost
    executor does not recompute earlier rounds. Labels only decrease, so the rounds stop when
    no label moves. A tax number shared by many ids is a single partial-aggregation key, not
    a list of pairs.
    """
    ensure_checkpoint_dir(registry.sparkSession)
    rows = registry.select(
        coerce_id("registro_ans").alias("id"), F.regexp_replace(F.col("cnpj"), r"[^0-9]", "").alias("tax")
    ).where(F.col("id").isNotNull())
    ids = rows.select("id").distinct()
    links = rows.where(F.col("tax").isNotNull() & (F.col("tax") != "")).select("id", "tax").distinct().checkpoint()
    labels = ids.select("id", F.col("id").alias("g")).checkpoint()
    moved = 1
    while moved:
        per_tax = links.join(labels, "id").groupBy("tax").agg(F.min("g").alias("tg"))
        offered = links.join(per_tax, "tax").groupBy("id").agg(F.min("tg").alias("og"))
        step = labels.join(offered, "id", "left").select("id", F.least("g", F.coalesce("og", "g")).alias("g"))
        parent = step.select(F.col("id").alias("g"), F.col("g").alias("pg"))
        jumped = step.join(parent, "g", "left").select("id", F.least("g", F.coalesce("pg", "g")).alias("g")).checkpoint()
        moved = jumped.alias("n").join(labels.alias("o"), "id").where(F.col("n.g") != F.col("o.g")).limit(1).count()
        labels = jumped
    sizes = labels.groupBy("g").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "g").select(
        F.col("id").alias("operator_id"), F.col("g").alias("group_id"), "group_size"
    )


REGISTRY_QUALITY_REPORT_SQL = (
    "WITH r AS (SELECT * FROM registry_rows)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{n}' AS \"column\", COUNT(*) FILTER (WHERE {n} IS NULL) AS nulls, "
        f"COUNT(*) FILTER (WHERE {n} IS NOT NULL AND trim({n}) = '') AS blanks, "
        + (
            f"COUNT(*) FILTER (WHERE {n} IS NOT NULL AND trim({n}) <> '' AND NOT ({rule})) AS invalid FROM r"
        )
        for n, rule in [
            ("registro_ans", "regexp_matches(trim(registro_ans), '^[0-9]+$')"),
            ("cnpj", "regexp_matches(regexp_replace(cnpj, '[./-]', '', 'g'), '^[0-9]{14}$')"),
            ("razao_social", "true"),
            ("nome_fantasia", "true"),
            ("modalidade", "true"),
            ("cidade", "true"),
            ("uf", "upper(trim(uf)) IN (" + ", ".join(f"'{s}'" for s in BRAZILIAN_STATES) + ")"),
            (
                "data_registro_ans",
                "(regexp_matches(data_registro_ans, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(data_registro_ans, '%Y-%m-%d') IS NOT NULL)"
                " OR (regexp_matches(data_registro_ans, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(data_registro_ans, '%d/%m/%Y') IS NOT NULL)",
            ),
        ]
    )
    + "\nUNION ALL\nSELECT '_key_', 0, 0, COUNT(*) FROM (SELECT id FROM (SELECT "
    + sql_coerce_id("registro_ans")
    + " AS id FROM registry_rows) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)\n"
)


MERGE_OPERATOR_REGISTRY_SQL = f"""
WITH r AS ({CONFORM_OPERATORS_SQL}),
rs AS (SELECT operator_id, COUNT(*) AS n, min({{'tax_id': tax_id, 'legal_name': legal_name, 'state': state, 'modality': modality}}) AS t
       FROM (SELECT DISTINCT operator_id, tax_id, legal_name, state, modality FROM r WHERE operator_id IS NOT NULL)
       GROUP BY operator_id),
ds AS (SELECT operator_id, COUNT(*) AS n, min({{'tax_id': tax_id, 'legal_name': legal_name, 'state': state, 'modality': modality}}) AS t
       FROM (SELECT DISTINCT operator_id, tax_id, legal_name, state, modality FROM plan_operators WHERE operator_id IS NOT NULL)
       GROUP BY operator_id),
j AS (
  SELECT COALESCE(rs.operator_id, ds.operator_id) AS operator_id, rs.n AS rn, ds.n AS dn, rs.t AS rt, ds.t AS dt
  FROM rs FULL OUTER JOIN ds ON rs.operator_id = ds.operator_id),
a AS (
  SELECT *, CASE WHEN rn > 1 OR dn > 1 THEN 'conflict'
                 WHEN dn IS NULL THEN 'insert'
                 WHEN rn IS NULL THEN 'kept'
                 WHEN rt.tax_id IS NOT DISTINCT FROM dt.tax_id AND rt.legal_name IS NOT DISTINCT FROM dt.legal_name
                      AND rt.state IS NOT DISTINCT FROM dt.state AND rt.modality IS NOT DISTINCT FROM dt.modality THEN 'unchanged'
                 ELSE 'update' END AS action
  FROM j)
SELECT operator_id, action,
       CASE WHEN action IN ('insert', 'update') THEN rt.legal_name WHEN action IN ('kept', 'unchanged') THEN dt.legal_name END AS legal_name
FROM a
"""

OPERATOR_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE r AS (SELECT {sql_coerce_id('registro_ans')} AS id, regexp_replace(cnpj, '[^0-9]', '', 'g') AS tax FROM registry_rows),
ids AS (SELECT DISTINCT id FROM r WHERE id IS NOT NULL),
e AS (SELECT DISTINCT id, tax FROM r WHERE id IS NOT NULL AND tax IS NOT NULL AND tax <> ''),
links AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM e a JOIN e b ON a.tax = b.tax),
reach(src, dst) AS (SELECT id, id FROM ids UNION SELECT reach.src, links.dst FROM reach JOIN links ON reach.dst = links.src)
SELECT src AS operator_id, MIN(dst) AS group_id, COUNT(DISTINCT dst) AS group_size FROM reach GROUP BY src
"""
