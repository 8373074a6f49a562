"""Run independent queries concurrently, since query planning dominates their runtime."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import SparkSession

from biotarn.plain_sql import build_statement
from tests.support.plans import scalable, watching_writes
from tests.support.tables import assert_matches_sql


def compare_selected_queries(
    spark: SparkSession, request: pytest.FixtureRequest
) -> dict[tuple, Future]:
    """Compare each query with its reference SQL, for the selected tests that use the requesting fixture.

    Those tests must be parametrized with ``package``, ``name`` and ``lake`` (a fixture name).
    """

    def compare_query(package: str, name: str, data_dir: str) -> None:
        query = getattr(import_module(f"{package}.queries"), name)
        assert_matches_sql(
            scalable(query(spark, data_dir)), data_dir, build_statement(package, name)
        )

    test_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (params["package"], params["name"], params["lake"]) for params in test_params
    ]
    futures = {}
    with watching_writes(spark, scalable), ThreadPoolExecutor(4) as pool:
        for package, name, lake in cases:
            try:
                futures[package, name, lake] = pool.submit(
                    compare_query, package, name, request.getfixturevalue(lake)
                )
            except pytest.skip.Exception as exc:
                futures[package, name, lake] = pool.submit(pytest.skip, exc.msg)
    return futures
