"""Statement columns recognised by what they hold, for files whose headers name nothing.

Every column is profiled over all lines of its file: how many of its values are text, name a
claim, look like money, or are registrations known to the registry. The shares score each
column for each role, and a file takes the roles that match best together, no column twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import coerce_id
from ledgerlake.functions.text import is_claim
from ledgerlake.operators.common import broadcast_if_small
from ledgerlake.plans.restatements import claim_lines
from ledgerlake.sources.statements import file_lines, ledger_files

# An amount has digits and a decimal mark before its last one or two; years and codes have none.
MONEY = r"^[+-]?[0-9][0-9.,]*[.,][0-9]{1,2}$"
# Least share of a column's values that speaks for a role.
LEAST_SHARE = 0.3


def profile_columns(files: DataFrame, lines: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per ledger file and header position (1-based), over non-blank values: their number
    (``filled``), and how many are text with letters, claims, amounts and known registrations.

    ``registrations`` has the known ids as ``operator_id``; it is small next to the lines and
    broadcast within a checked size. Only counts per column are shuffled.
    """
    known = registrations.where("operator_id is not null").select("operator_id").distinct().withColumn("is_known", F.lit(True))
    values = file_lines(ledger_files(files), lines, []).select("file_id", F.posexplode("fields").alias("pos", "value"))
    values = values.where(F.trim("value") != "").withColumn("operator_id", coerce_id("value"))
    told = values.join(broadcast_if_small(known), "operator_id", "left")
    return told.groupBy("file_id", (F.col("pos") + 1).alias("position")).agg(
        F.count(F.lit(1)).alias("filled"),
        F.count_if(F.col("value").rlike(r"\p{L}{3}")).alias("letters"),
        F.count_if(is_claim("value")).alias("claims"),
        F.count_if(F.trim("value").rlike(MONEY)).alias("money"),
        F.count_if(F.col("is_known")).alias("known"),
    )


def roles_by_content(files: DataFrame, profile: DataFrame) -> DataFrame:
    """Per ledger file the positions of its description, registration and amount (NULL if no column
    fits), and ``fits``, whether it has a description and so can be consolidated.

    A description is the text column that names claims most often, a registration the column with most
    known ids. All columns of amounts match equally, and the leftmost one is taken.
    """
    share = {name: F.col(name) / F.col("filled") for name in ("letters", "claims", "money", "known")}
    scores = {
        "description": F.when(share["letters"] >= LEAST_SHARE, share["letters"] / 2 + share["claims"]),
        "registration": F.when(share["known"] >= LEAST_SHARE, share["known"]),
        "amount": F.when(share["money"] >= LEAST_SHARE, F.lit(1.0)),
    }
    candidates = [
        F.concat(
            F.array(F.expr("named_struct('position', cast(null as int), 'score', 0.0D)")),
            F.collect_list(F.when(score.isNotNull(), F.struct(F.col("position").cast("int").alias("position"), score.cast("double").alias("score")))),
        ).alias(role)
        for role, score in scores.items()
    ]
    # a file has few columns, so all ways to give out the roles are weighed; ties go to the left
    ways = F.expr("""
        flatten(transform(description, d -> flatten(transform(registration, r -> transform(amount, a -> named_struct(
            'score', d.score + r.score + a.score,
            'leftmost', named_struct('a', -a.position, 'd', -d.position, 'r', -r.position),
            'clash', coalesce(d.position = r.position, false) or coalesce(d.position = a.position, false) or coalesce(r.position = a.position, false)))))))
    """)
    best = F.array_max(F.filter(ways, lambda way: ~way["clash"]))["leftmost"]
    found = profile.groupBy("file_id").agg(*candidates).select("file_id", best.alias("best"))
    columns = {"desc_pos": "d", "reg_pos": "r", "amount_pos": "a"}
    bound = ledger_files(files).select("file_id", "source_file").join(found, "file_id", "left")
    return bound.select("file_id", "source_file", *[(-F.col(f"best.{key}")).alias(name) for name, key in columns.items()]).withColumn(
        "fits", F.col("desc_pos").isNotNull()
    )


def consolidate_by_content(files: DataFrame, lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Claim lines of all ledger files, read by the positions in ``roles`` instead of header names."""
    bound = ledger_files(files).drop("desc_pos", "reg_pos", "amount_pos", "source_file").join(roles, "file_id")
    return claim_lines(bound.where("fits"), lines).select("file_id", "line_no", "registration", "amount")
