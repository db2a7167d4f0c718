"""Compare each named query with its reference SQL, where one exists, on the sample tables."""

import importlib
import inspect
import pkgutil

import pytest

from seatledger import plans
from seatledger.plans import csv_exports, csv_exports_sql
from tests.comparison import assert_matches_sql


def iter_queries_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module = importlib.import_module(f"{plans.__name__}.{name}")
        sql_module = importlib.import_module(f"{plans.__name__}.{name}_sql")
        for query_name, query in inspect.getmembers(query_module, inspect.isfunction):
            if statement := getattr(sql_module, query_name.upper(), None):
                yield pytest.param(query, statement, id=query_name)


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(query(spark, folder), statement, folder)


def test_file_digests_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    digests_df = csv_exports.source_fingerprint(spark, folder)
    assert_matches_sql(
        digests_df.drop("fingerprint"), csv_exports_sql.FILE_DIGESTS, folder
    )
