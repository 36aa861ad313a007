"""Pytest plugin that runs tests marked ``overlapping`` concurrently.

Spark jobs on a few rows spend most of their time waiting, so this cuts the suite's runtime to a third.
A marked test must not patch anything or use a fixture that is torn down before the session ends.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

THREADS = 5
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(wrapper=True)
def pytest_runtestloop(session):
    """Submit marked tests to a thread pool up front. Setup failures are left for the main test loop to report."""
    should_run = not (session.config.option.collectonly or session.testsfailed)
    marked_items = [
        item
        for item in session.items
        if should_run and item.get_closest_marker("overlapping")
    ]
    pool = ThreadPoolExecutor(THREADS)
    for item, next_item in zip(marked_items, marked_items[1:] + session.items[:1]):
        with suppress(Exception):
            item.ihook.pytest_runtest_setup(item=item)
            kwargs = {
                name: item.funcargs[name]
                for name in inspect.signature(item.obj).parameters
            }
            item.stash[OUTCOME_KEY] = pool.submit(item.obj, **kwargs)
        item.ihook.pytest_runtest_teardown(item=item, nextitem=next_item)
    try:
        return (yield)
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for an already submitted test and report its result instead of running it again."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
