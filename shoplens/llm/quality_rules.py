"""Quality rules over documents, kept as a ledger of measurements and failed-rule bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per
failed rule, so that a policy (a named set of rules) can be applied, changed or compared later
without reading a text again.

Defined results: a NULL text counts as empty and fails ``too_few_words``; repeated rows are
judged each on its own; an empty table gives an empty ledger; other columns of the input,
whatever their names, neither disturb nor enter the ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import computed_once, occurrences, words
from shoplens.sources.tables import load_table

# Characters that prose seldom needs.
SYMBOLS = r"#*$%&|<>"
# A word is repeated when it lies in a window of this many words that occurs twice in the text.
WINDOW = 8

# Rule name -> condition of failure over the measurements. The position gives the rule's bit, so
# new rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
}
BASE_RULES = ("too_few_words", "repeated_words")

# Policy version -> the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_exclamations", "n_capitals", "n_lines")


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in names)


def _measured(texts: DataFrame) -> DataFrame:
    """Add the measurements to a frame with a column ``text``.

    Repeated windows are found inside the row: window hashes are sorted with their positions,
    equal neighbours are repeats, and the words they cover are counted once. Texts whose window
    hashes are all distinct skip the sort.
    """
    steps = texts.withColumn("text", F.coalesce("text", F.lit(""))).withColumns({
        "_words": words(F.col("text")),
        "_lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    steps = steps.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": occurrences(F.col("text"), SYMBOLS).cast("long"),
        "n_exclamations": occurrences(F.col("text"), "!").cast("long"),
        "n_capitals": occurrences(F.col("text"), r"\p{Lu}").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    # A window of eight words is a pair of fours, each a pair of twos.
    for half in (1, 2, 4):
        steps = steps.withColumn("_windows", F.expr(
            f"transform(_windows, (h, i) -> xxhash64(h, get(_windows, i + {half})))"))
    steps = steps.withColumn("_windows", F.expr(
        f"slice(_windows, 1, greatest(size(_windows) - {WINDOW - 1}, 0))"))
    steps = steps.withColumn("_sorted", F.expr("""
        if(size(array_distinct(_windows)) = size(_windows), null,
           sort_array(transform(_windows, (h, i) -> struct(h as h, i as i))))"""))
    steps = steps.withColumn("_repeats", F.expr("""
        sort_array(transform(
            filter(_sorted, (x, k) -> x.h = get(_sorted, k - 1).h or x.h = get(_sorted, k + 1).h),
            x -> x.i))"""))
    steps = steps.withColumn("n_repeat_words", F.expr(f"""
        coalesce(aggregate(
            transform(_repeats, (p, k) -> least({WINDOW}, coalesce(get(_repeats, k + 1) - p, {WINDOW}))),
            0L, (total, n) -> total + n), 0L)"""))
    return computed_once(steps, texts.columns, MEASURES)


def _failures() -> Column:
    bits = [F.when(F.expr(failed), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, failed in enumerate(RULES.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, all measurements and ``failures``, a bit per failed rule."""
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return _measured(texts).select(id_col, *MEASURES, _failures().alias("failures"))


def apply_policy(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """Add ``base_failed`` (a base rule failed) and ``kept`` (no rule of the policy failed)."""
    failed = lambda names: F.col("failures").bitwiseAND(F.lit(rule_mask(names))) != 0
    return ledger.withColumns({
        "base_failed": failed(BASE_RULES),
        "kept": ~failed(BASE_RULES) & ~failed(POLICIES[version]),
    })


def rule_ablation(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it (``failed``), and those that would be kept
    if only this rule were left out (``failed_alone``).

    The ledger is first counted per combination of failure bits, of which there are at most two
    to the number of rules, so each rule is weighed on a table of bounded size.
    """
    names = POLICIES[version]
    combos = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(rule_mask(names))).alias("bits"))
              .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).cast("long").alias("bit"))
        for name in names])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return combos.select("bits", "n", rules).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0))
        .alias("failed_alone"))


def keep_good_documents(docs: DataFrame, version: str = "v1", text_col: str = "text") -> DataFrame:
    """The documents that a policy keeps, with all their columns."""
    judged = _measured(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    return apply_policy(judged.select("row", _failures().alias("failures")), version).where(
        "kept").select("row.*")


def run_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Judge every document by the current policy."""
    return apply_policy(rule_ledger(load_table(spark, input_dir, "documents")))
