"""Check that every query expressible in SQL matches its reference SQL."""

import inspect

import pytest

from adrank.analytics import queries as analytics
from adrank.analytics import sql as analytics_sql
from adrank.operators import sql as shared_sql
from adrank.plans import queries as plans
from adrank.plans import sql as plans_sql
from adrank.plans import steps
from adrank.serving import queries as serving
from adrank.serving import sql as serving_sql

SQL_MODULES = {
    analytics: analytics_sql,
    plans: plans_sql,
    steps: plans_sql,
    serving: serving_sql,
}

CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and hasattr(sql_module, name.upper())
]


def test_every_sql_statement_has_a_matching_query():
    covered_names = {case.id.upper() for case in CASES}
    for sql_module in SQL_MODULES.values():
        statement_names = {
            name for name in vars(sql_module) if name.isupper() and name[0] != "_"
        }
        assert statement_names - set(vars(shared_sql)) <= covered_names
