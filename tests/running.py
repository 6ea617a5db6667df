"""Helpers for running slow, independent test cases concurrently."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_TESTS = 6

SHARED_FIXTURES = {
    "spark",
    "data_root",
    "sample_dir",
    "large_dir",
    "awkward_dir",
    "empty_dir",
}
PER_TEST_DIR_FIXTURES = {"tmp_path", "out_dir"}
INFRASTRUCTURE_FIXTURES = {"request", "tmp_path_factory", "side_by_side"}


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Implement a fixture that submits ``check`` for every selected test that uses the fixture.

    Spark overhead dominates on small data, so this is several times faster than running the cases
    sequentially. Yields a function that takes a case's parameters and returns its result.
    """
    futures: dict[frozenset, Future] = {}
    pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS)
    for item in request.session.items:
        if request.fixturename in item.fixturenames and item.module is request.module:
            params = item.callspec.params
            futures[frozenset(params.items())] = pool.submit(check, **params)
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)


def _get_test_params(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return (
        inspect.signature(test.function).parameters.keys()
        - _get_test_params(test).keys()
    )


def is_independent(test: pytest.Function) -> bool:
    """Return whether a test uses Spark with only shared data and per-test directories.

    Autouse and transitively requested fixtures are also considered.
    """
    used_fixtures = set(test.fixturenames) - _get_test_params(test).keys()
    return (
        {"spark"}
        <= used_fixtures
        <= SHARED_FIXTURES | PER_TEST_DIR_FIXTURES | INFRASTRUCTURE_FIXTURES
    )


def run_independent_tests(request: pytest.FixtureRequest) -> dict[str, Future]:
    """Run a module's selected independent tests and return their futures, keyed by node ID.

    Blocks until all of them finish, so none sees a constant monkeypatched by another test.
    """
    tmp_path_factory = request.getfixturevalue("tmp_path_factory")
    futures = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
        for test in request.session.items:
            if test.module is request.module and is_independent(test):
                test_dir = tmp_path_factory.mktemp("case")
                dir_fixtures = {"tmp_path": test_dir, "out_dir": str(test_dir / "out")}
                fixture_values = {
                    n: dir_fixtures.get(n) or request.getfixturevalue(n)
                    for n in _get_fixture_names(test)
                }
                futures[test.nodeid] = pool.submit(
                    test.function, **fixture_values, **_get_test_params(test)
                )
    return futures
