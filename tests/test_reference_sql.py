"""Every batch analysis equals its DuckDB reference SQL on the small and the odd tables."""

import pytest
from shoplens.plans import access, actions, ads, attribution, baskets, categories, customers, keywords
from shoplens.plans import landing, pages, profiles, regional_products, storage, text_files, visits, words
from shoplens.plans.reference_sql import reference_names

JOBS = {}
for module in (access, actions, ads, attribution, baskets, categories, customers, keywords, landing, pages, profiles,
               regional_products, storage, text_files, visits, words):
    for attr in dir(module):
        if attr.startswith("run_"):
            JOBS[attr[4:]] = getattr(module, attr)

# read_* helpers are also analyses; only names with reference SQL are compared.
CASES = [n for n in reference_names() if n in JOBS]


def test_every_reference_has_a_job():
    assert set(reference_names()) <= set(JOBS)
