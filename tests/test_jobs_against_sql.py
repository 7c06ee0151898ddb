"""Check that every job with a DuckDB reference query returns the same result as that query."""

import importlib
import pkgutil

import pytest

from gainwood import plans
from tests.compare import assert_matches_sql


def discover_job_sql_pairs():
    for module in pkgutil.iter_modules(plans.__path__, "gainwood.plans."):
        if module.name.endswith("_sql"):
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, statement in vars(importlib.import_module(module.name)).items():
                if name[0].isupper() and callable(
                    job := getattr(job_module, name.lower(), None)
                ):
                    yield pytest.param(job, statement, id=name.lower())


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(("job", "statement"), list(discover_job_sql_pairs()))
def test_job_matches_reference_sql(spark, data_dirs, job, statement, tables):
    assert_matches_sql(job(spark, data_dirs[tables]), statement, data_dirs[tables])
