"""The report path: consolidated claim lines enriched from the registry, aggregated per
operator name and state, ranked and exported.

The registry is bound to roles by keyword (key, name, state), so an export with renamed or
missing columns degrades to labelled rows instead of failing. The registry is bounded by the
operator universe, so the enrichment join is planned as a broadcast hash join; its key
equality is NULL-safe, so lines without a usable registration meet registry rows without one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import coerce_id
from ledgerlake.functions.text import NAME_KEYWORDS, REGISTRY_KEY_KEYWORDS, STATE_KEYWORDS
from ledgerlake.operators.analytics import UNKNOWN_NAME, UNKNOWN_STATE
from ledgerlake.operators.common import row_mean, total
from ledgerlake.operators.numbering import rank_bounded

NO_REGISTRY = "SEM CADASTRO"
MISSING_COLUMNS = "ERRO COLUNAS"


def bind_columns(df: DataFrame, keywords: tuple[str, ...]) -> str | None:
    """The leftmost column whose trimmed, upper-cased name contains any keyword."""
    for c in df.columns:
        n = c.strip().upper()
        if any(k in n for k in keywords):
            return c
    return None


@dataclass
class RegistryRoles:
    key: str | None
    name: str | None
    state: str | None

    @property
    def usable(self) -> bool:
        return self.key is not None and self.name is not None


def registry_roles(registry: DataFrame) -> RegistryRoles:
    return RegistryRoles(
        key=bind_columns(registry, REGISTRY_KEY_KEYWORDS),
        name=bind_columns(registry, NAME_KEYWORDS),
        state=bind_columns(registry, STATE_KEYWORDS),
    )


def enrich_expenses(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach registry name and state to every claim line, keeping unregistered lines.

    Ids on both sides are coerced leniently; NULL matches NULL and duplicate registry ids
    multiply lines. A missing name or state takes the unknown labels, also on matched rows.
    A registry without a state column gives ``ND`` everywhere.
    """
    roles = registry_roles(registry)
    if not roles.usable:
        raise ValueError("registry has no key or name column; use enrich_degraded")
    state = F.col(f"`{roles.state}`") if roles.state else F.lit(None).cast("string")
    reg = registry.select(
        coerce_id(F.col(f"`{roles.key}`")).alias("_rid"),
        F.col(f"`{roles.name}`").alias("_name"),
        state.alias("_state"),
    )
    lines = claims.withColumn("operator_id", coerce_id("registration"))
    j = lines.join(reg, lines["operator_id"].eqNullSafe(reg["_rid"]), "left")
    return j.select(
        "file_id",
        "line_no",
        "operator_id",
        F.coalesce("_name", F.lit(UNKNOWN_NAME)).alias("legal_name"),
        F.coalesce("_state", F.lit(UNKNOWN_STATE)).alias("state"),
        "amount",
    )


def enrich_degraded(claims: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Label every claim line when no usable registry exists: ``SEM CADASTRO`` without a
    registry, ``ERRO COLUNAS`` when it lacks a key or name column; the state is ``ND``."""
    label = NO_REGISTRY if registry is None else MISSING_COLUMNS
    return claims.select(
        "file_id",
        "line_no",
        coerce_id("registration").alias("operator_id"),
        F.lit(label).alias("legal_name"),
        F.lit(UNKNOWN_STATE).alias("state"),
        "amount",
    )


def enrich(claims: DataFrame, registry: DataFrame | None) -> DataFrame:
    """``enrich_expenses`` with a usable registry, ``enrich_degraded`` otherwise."""
    if registry is not None and registry_roles(registry).usable:
        return enrich_expenses(claims, registry)
    return enrich_degraded(claims, registry)


def report_stats(enriched: DataFrame) -> DataFrame:
    """Total, row mean and sample spread of positive amounts per (legal name, state)."""
    return (
        enriched.where(F.col("amount") > 0)
        .groupBy("legal_name", "state")
        .agg(total().alias("total"), row_mean().alias("mean"), F.stddev_samp("amount").alias("stddev"))
    )


def aggregate_report(claims: DataFrame, registry: DataFrame | None) -> DataFrame:
    """The ranked per-operator report: positive claim amounts enriched from the registry,
    aggregated per (legal name, state) and ranked by total (ties by name, then state).

    All orphans share one group, and different operators sharing a name and state merge.
    The groups are bounded by registry names, so one ordered window ranks them.
    """
    return ranked_report(enrich(claims, registry))


def ranked_report(enriched: DataFrame) -> DataFrame:
    """The report of already enriched claim lines."""
    stats = report_stats(enriched)
    ranked = rank_bounded(stats, [F.col("total").desc_nulls_last(), F.col("legal_name").asc(), F.col("state").asc()])
    return ranked.select("rank", "legal_name", "state", "total", "mean", "stddev")


def tax_number(text: F.Column) -> F.Column:
    """The 14 digits of a company's tax number, however it is punctuated; NULL for any other count."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits) == 14, digits)


def report_by_tax_id(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """The ranked report of a ledger that names operators by tax number, in a column ``CNPJ``.

    Positive claim lines meet every registry row of their tax number; lines without a usable
    one, or unknown to the registry, take the unknown labels.
    """
    names = registry.select(
        tax_number(F.col("cnpj")).alias("_tax"), F.col("razao_social").alias("_name"), F.col("uf").alias("_state")
    )
    lines = claims.where(F.col("amount") > 0).select("amount", tax_number(F.col("CNPJ")).alias("_tax"))
    enriched = lines.join(names.where(F.col("_tax").isNotNull()), "_tax", "left").select(
        F.coalesce("_name", F.lit(UNKNOWN_NAME)).alias("legal_name"),
        F.coalesce("_state", F.lit(UNKNOWN_STATE)).alias("state"),
        "amount",
    )
    return ranked_report(enriched)
