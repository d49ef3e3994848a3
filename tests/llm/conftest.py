"""Run tests concurrently when they depend only on the Spark session and the shared tables.

On small tables Spark query planning dominates the runtime, so several concurrent operators take
little longer than one.
"""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_SHARED_FIXTURES = ("spark", "data_root", "small", "large")
_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="package", autouse=True)
def side_by_side(request: pytest.FixtureRequest) -> None:
    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            fixture_names = (
                inspect.signature(test.function).parameters.keys() - params.keys()
            )
            if request.node in test.listchain() and "spark" in fixture_names <= set(
                _SHARED_FIXTURES
            ):
                fixture_values = {
                    name: request.getfixturevalue(name) for name in fixture_names
                }
                test.stash[_FUTURE_KEY] = pool.submit(
                    test.function, **params, **fixture_values
                )


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
