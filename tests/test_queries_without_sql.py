"""Queries whose result no SQL states exactly: samples and the word-count map."""

import math
from collections import Counter

from oracle import data_dir
from shoplens.plans import actions, words
from shoplens.schemas import ACTION_NAMES
from shoplens.sources.tables import load_table


def test_bernoulli_sample_bounds_subset_and_repeatability(spark):
    folder = data_dir("odd")
    table = Counter(tuple(r) for r in load_table(spark, folder, "user_visit_action")
                    .select(*ACTION_NAMES).collect())
    n, p = sum(table.values()), 0.1
    first = Counter(tuple(r) for r in actions.run_sample_actions_bernoulli(spark, folder).collect())
    again = Counter(tuple(r) for r in actions.run_sample_actions_bernoulli(spark, folder).collect())
    assert first == again
    assert abs(sum(first.values()) - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    assert all(table[row] >= k for row, k in first.items())


def test_poisson_sample_bounds_and_rows(spark):
    folder = data_dir("odd")
    table = set(tuple(r) for r in load_table(spark, folder, "user_visit_action")
                .select(*ACTION_NAMES).collect())
    n = load_table(spark, folder, "user_visit_action").count()
    rows = [tuple(r) for r in actions.run_sample_actions_poisson(spark, folder).collect()]
    assert abs(len(rows) - 2 * n) <= 5 * math.sqrt(2 * n) + 1
    assert set(rows) <= table
    assert Counter(rows) == Counter(tuple(r) for r in
                                    actions.run_sample_actions_poisson(spark, folder).collect())


def test_word_count_map_equals_word_count(spark):
    folder = data_dir("odd")
    counts = {r["word"]: r["count"] for r in words.run_word_count(spark, folder).collect()}
    assert words.run_word_count_map(spark, folder).first()["counts"] == counts
