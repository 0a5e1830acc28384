"""Runs independent tests at the same time, because one job on a tiny table leaves most cores idle.

A test is independent if it asks only for Spark, the shared datasets, its parameters and `tmp_path`. Such tests
start in threads when the session does, and pytest collects each outcome when it reaches the test. Tests that
patch the library or are marked `alone` come last. `--one-by-one` turns all this off.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest

MAX_WORKERS = 6
SHARED_FIXTURES = {
    "spark",
    "datasets",
    "small_dir",
    "medium_dir",
    "odd_dir",
    "odd_tables",
    "empty_dir",
}
FUTURE_STASH_KEY = pytest.StashKey[Future]()


def _get_parameters(item: pytest.Function) -> dict:
    return item.callspec.params if item.get_closest_marker("parametrize") else {}


def _get_fixture_names(item: pytest.Function) -> set[str]:
    return signature(item.obj).parameters.keys() - _get_parameters(item).keys()


def _must_run_serially(item: pytest.Function) -> bool:
    return (
        "monkeypatch" in item.fixturenames
        or item.get_closest_marker("alone") is not None
    )


def _can_run_concurrently(item: pytest.Function) -> bool:
    return {"spark"} <= _get_fixture_names(item) <= SHARED_FIXTURES | {
        "tmp_path"
    } and not _must_run_serially(item)


def pytest_addoption(parser):
    parser.addoption(
        "--one-by-one", action="store_true", help="run no two tests at the same time"
    )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: (_must_run_serially(item), _can_run_concurrently(item)))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if FUTURE_STASH_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[FUTURE_STASH_KEY].result()
    return True


@pytest.fixture(scope="session")
def start_independent_tests(request, tmp_path_factory):
    def resolve_fixture(name: str):
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(MAX_WORKERS)
    if not request.config.getoption("--one-by-one"):
        for item in filter(_can_run_concurrently, request.session.items):
            fixtures = {
                name: resolve_fixture(name) for name in _get_fixture_names(item)
            }
            item.stash[FUTURE_STASH_KEY] = pool.submit(
                item.obj, **fixtures, **_get_parameters(item)
            )
    yield
    pool.shutdown(cancel_futures=True)
