"""Check that every exact query has a DuckDB reference SQL statement."""

import re

import pytest

from jobmarket.catalog import get_all_queries
from jobmarket.curation import queries_sql as curation
from jobmarket.ingest import queries_sql as ingest
from jobmarket.plans import queries_sql as plans
from jobmarket.quality import queries_sql as quality
from jobmarket.reports import queries_sql as reports

QUERIES = get_all_queries()

STATEMENTS = {
    constant_name.removesuffix("_SQL").lower(): sql
    for module in (ingest, curation, reports, quality, plans)
    for constant_name, sql in vars(module).items()
    if constant_name.endswith("_SQL")
}


def test_only_approximate_and_model_queries_lack_reference_sql():
    for name in QUERIES.keys() - STATEMENTS.keys():
        assert (
            name.startswith("approx_")
            or QUERIES[name].__module__ == "jobmarket.models.queries"
        )
