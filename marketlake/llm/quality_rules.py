"""Quality rules with a ledger of failures.

Each document's text is measured once and every rule is evaluated once. The ledger keeps the
measurements and one bit per failed rule. Policies are versioned sets of rules; applying one, or
asking what it would keep without one of its rules, takes bit operations on the ledger and
never reads a text again. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8

#: Rules by name, in the order of their bits; new rules go to the end. Each is true for a failing document.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "shouting": "10 * n_capitals > 4 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_few_words", "repeated_passages"),
    "full-1": tuple(RULES),
}
BASE_POLICY, CURRENT_POLICY = "base-1", "full-1"


def _bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    return sum(_bit(rule) for rule in POLICIES[policy])


def _pairs_hashed(column: str, apart: int) -> Column:
    """Hash of each element with the one ``apart`` places on; the last ones, without a partner, are void."""
    return F.zip_with(column, F.slice(column, F.lit(apart + 1), F.size(column)), lambda a, b: F.xxhash64(a, b))


def _measured(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row of measurements per document.

    A column that the next step uses more than once is a step of its own, so that Spark
    computes it once. Windows are hashed by doubling: pairs, pairs of pairs, and so on.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    steps = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id",
        F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    measured = ["doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines"]
    steps = steps.select(
        "doc_id", "n_symbols", "n_capitals", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("of_1"))
    for width in (1, 2, 4):
        steps = steps.select(*measured, _pairs_hashed(f"of_{width}", width).alias(f"of_{2 * width}"))
    windows = F.slice("of_8", F.lit(1), F.greatest(F.size("of_8") - (WINDOW_WORDS - 1), F.lit(0)))
    steps = steps.select(*measured, windows.alias("windows"))
    in_order = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    steps = steps.select(*measured, F.when(repeats, in_order).alias("sorted"))
    twice = F.filter("sorted", lambda x, j: F.coalesce(x["h"] == F.get("sorted", j - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("sorted", j + 1)["h"], F.lit(False)))
    steps = steps.select(*measured, F.sort_array(F.transform(twice, lambda x: x["i"])).alias("starts"))
    covered = F.zip_with("starts", F.slice("starts", F.lit(2), F.size("starts")),
                         lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)).cast("long"))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return steps.select(*measured, F.when(F.col("starts").isNull(), F.lit(0)).otherwise(total).alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measurements of every document and ``failed_rules``, a bit for each rule that it fails.

    Words are runs of anything but white space. ``word_chars`` counts their characters,
    ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in windows of 8 that occur twice or more in the text. A null text counts as empty and
    fails for its length; an empty table gives an empty ledger. Store the ledger before filtering it: Spark moves
    filters to the scan and would work out their columns again and again.
    """
    bits = sum((F.when(F.expr(rule), F.lit(_bit(name))).otherwise(F.lit(0)) for name, rule in RULES.items()), F.lit(0))
    return _measured(docs, id_column, text_column).withColumn("failed_rules", bits.cast("long"))


def apply_policy(policy: str, without: str | None = None) -> Column:
    """Whether a row of the ledger passes ``policy``, or would pass it without one of its rules."""
    mask = policy_mask(policy) & ~(_bit(without) if without else 0)
    return F.col("failed_rules").bitwiseAND(F.lit(mask)) == 0


def policy_ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """(rule, failed, kept_without, lost_to_it_alone) for each rule of a policy, over the whole ledger.

    Rows are first counted by their failure bits, of which there are few, and the rules are
    then weighed against those counts.
    """
    counted = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_bit(r)).alias("bit")) for r in POLICIES[policy]]))
    others = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)) - F.col("bit")) == 0
    failed = F.col("failed_rules").bitwiseAND(F.col("bit")) != 0
    n = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counted.select("failed_rules", "n", rules.alias("r")).select("failed_rules", "n", "r.*").groupBy("rule").agg(
        n(failed).alias("failed"), n(others).alias("kept_without"), n(others & failed).alias("lost_to_it_alone"))
