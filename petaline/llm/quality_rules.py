"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule; a policy is a mask of the rules that count.  A
change of policy, or the question what a rule costs, then needs only the
ledger and not the texts.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8

#: Rule names in the order of their bits, with the condition that fails a document.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 40 * n_words",
}

#: The rules that each policy version applies.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbols", "repeated_lines", "word_length"),
}
BASE_POLICY, CURRENT_POLICY = 1, 2


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy version applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def passes(version: int, failed: str = "failed_rules") -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(version))) == 0


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every text: one row per input row, with the id and

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words in 8-word windows that occur at least twice).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(
        F.col(id_col).alias("doc_id"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE)).alias("lines"),
    )
    hashed = words.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")))
    windows = hashed.withColumn(
        "windows",
        F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])),
    ).drop("hashes")
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")
    repeated = ordered.withColumn(
        "repeated",
        F.sort_array(
            F.transform(
                F.filter(
                    "ordered",
                    lambda w, k: (w.h == F.get("ordered", k - 1).h) | (w.h == F.get("ordered", k + 1).h),
                ),
                lambda w: w.i,
            )
        ),
    ).drop("ordered")
    covered = F.aggregate(
        "repeated",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda a, start: F.struct(
            start.alias("last"), (a.words + F.least(F.lit(WINDOW), start - a.last)).alias("words")
        ),
        lambda a: a.words,
    )
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("repeated")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``measure`` with ``failed_rules``: bit k is set when rule k of ``RULES`` fails.

    Nulls: a null text is measured as an empty one; a null id is kept.  Repeated
    rows each get their own ledger row.  Other columns are left out.
    """
    bits = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())), F.lit(0))
    return measure(docs, id_col, text_col).withColumn("failed_rules", bits.cast("bigint"))


def ablations(rows: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy costs: one row per rule with

    ``failed`` (documents that fail it) and ``only_this`` (documents that would be
    kept without it).  Documents are first counted by their failure bits, so only
    one row per combination of bits is looked at again.
    """
    mask = policy_mask(version)
    counts = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("bigint").alias("bit")) for r in POLICIES[version]])
    each = counts.select("bits", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this"),
    )
