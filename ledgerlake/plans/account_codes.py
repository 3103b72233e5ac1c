"""Account codes for statement lines that come without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import first_position
from ledgerlake.operators.common import broadcast_if_small
from ledgerlake.operators.ledger import ACCOUNT_KEYWORDS
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.statements import field_at, file_lines, ledger_files

#: Weight of a word that a code's descriptions never hold.
UNSEEN = 0.1


def _words(descriptions: DataFrame) -> DataFrame:
    """One row per description and distinct word of it, with their number as ``_words``."""
    words = F.array_distinct(F.filter(F.split("description", r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    return descriptions.withColumn("_all", words).select("*", F.size("_all").alias("_words"), F.explode("_all").alias("word")).drop("_all")


def fitting_codes(descriptions: DataFrame, counts: DataFrame) -> DataFrame:
    """``account`` for each of the distinct ``descriptions``, from ``counts`` of lines per description and code.

    A description that lines with a code have takes its most frequent one; ``known`` says that
    it is the only one. For any other description, naive Bayes over its words judges the
    codes that share a word with it. If none does, the most frequent code of all is taken.
    """
    used = counts.where(F.col("description") != "").groupBy("description").agg(
        F.max_by("code", F.struct("lines", "code")).alias("account"), (F.count(F.lit(1)) == 1).alias("known")
    )
    found = descriptions.join(used, "description", "left")
    # long texts have many words, so a word goes with the number of its description rather than the text
    new = found.where(F.col("account").isNull()).select("description", F.monotonically_increasing_id().alias("_id")).checkpoint()
    per_word = _words(counts).groupBy("word", "code").agg(F.sum("lines").alias("_lines"))
    weight = F.ln((F.col("_lines") + UNSEEN) / UNSEEN).alias("_weight")
    sizes = per_word.groupBy("code").agg(F.sum("_lines").alias("_size"))
    frequency = counts.groupBy("code").agg(F.sum("lines").alias("_frequency"))
    # the codes of a word stay together until all words of a description have met: one row per word, however many codes
    codes_of_word = per_word.groupBy("word").agg(F.collect_list(F.struct("code", weight)).alias("_codes"))
    met = _words(new).select("_id", "_words", "word").join(codes_of_word, "word").select("_id", "_words", "_codes").repartition("_id")
    shared = met.select("_id", "_words", F.inline("_codes")).groupBy("_id", "_words", "code").agg(F.sum("_weight").alias("_shared"))
    score = F.col("_shared") + F.ln("_frequency") - F.col("_words") * F.ln((F.col("_size") + 1) / UNSEEN)
    judged = shared.join(sizes, "code").join(frequency, "code").groupBy("_id").agg(F.max_by("code", F.struct(score, "code")).alias("_judged"))
    judged = new.join(judged, "_id").select("description", "_judged")
    usual = frequency.orderBy(F.desc("_frequency"), "code").first()
    account = F.coalesce("account", "_judged", F.lit(usual and usual.code).cast("string"))
    return found.join(judged, "description", "left").select("description", F.coalesce("known", F.lit(False)).alias("known"), account.alias("account"))


def fill_account_codes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The fitting account code of every described ledger line that has none: ``file_id``, ``line_no``, ``known``, ``account``.

    Only distinct descriptions are judged, ignoring case. ``account`` is NULL only if no line has a code.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    ledgers = ledger_files(files).withColumn("_code_pos", first_position("names", ACCOUNT_KEYWORDS))
    described = file_lines(ledgers, lines, ["desc_pos", "_code_pos"]).select(
        "file_id",
        "line_no",
        F.lower(F.trim(F.coalesce(field_at("desc_pos"), F.lit("")))).alias("description"),
        F.trim(F.coalesce(field_at("_code_pos"), F.lit(""))).alias("code"),
    )
    counts = described.where(F.col("code") != "").groupBy("description", "code").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    missing = described.where((F.col("code") == "") & (F.col("description") != ""))
    codes = fitting_codes(missing.select("description").distinct(), counts)
    return missing.join(broadcast_if_small(codes), "description").select("file_id", "line_no", "known", "account")
