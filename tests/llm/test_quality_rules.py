"""Quality rules against a plain-Python count of the same measures."""

import re

from shoplens.llm.quality_rules import (apply_policy, keep_good_documents, rule_ablation,
                                        rule_ledger)

PROSE = " ".join(f"word{i} and" for i in range(30))
# Made-up texts: empty, blank, repeated, symbol-laden and ordinary.
TEXTS = [
    None, "", " \t\n ", "one two", PROSE, PROSE + "\n" + PROSE, "a b c d e f g h " * 5,
    "x\ny\nx\n\n \nx", "STOP!! " * 12 + PROSE.upper(), "a | b " * 40, PROSE + " ünïcode\x0bé #1",
    " ".join(f"w{i}" for i in range(5000)) + " w1 w2 w3 w4 w5 w6 w7 w8 w9", "solo" * 40000,
]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    spots = {}
    for i in range(len(words) - 7):
        spots.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {p + k for at in spots.values() if len(at) > 1 for p in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def frame(spark):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, failures string, n_words int")


def test_measures_equal_a_plain_count(spark):
    rows = {r["doc_id"]: r for r in rule_ledger(frame(spark)).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == measured(text), i


def test_policy_keeps_prose_and_rejects_junk(spark):
    kept = {r["doc_id"] for r in apply_policy(rule_ledger(frame(spark))).where("kept").collect()}
    assert kept == {4, 10, 11}
    rows = keep_good_documents(frame(spark))
    assert rows.columns == ["doc_id", "text", "failures", "n_words"]
    assert {r["doc_id"] for r in rows.collect()} == kept


def test_ablation_counts_rules_that_reject_alone(spark):
    rows = {r["rule"]: (r["failed"], r["failed_alone"])
            for r in rule_ablation(rule_ledger(frame(spark))).collect()}
    ledger = [r["failures"] for r in rule_ledger(frame(spark)).collect()]
    assert rows["too_few_words"] == (sum(f & 1 for f in ledger), sum(f == 1 for f in ledger))
    assert sum(alone for _, alone in rows.values()) == sum(bin(f).count("1") == 1 for f in ledger)


def test_empty_table(spark):
    assert apply_policy(rule_ledger(frame(spark).limit(0))).count() == 0
