"""Test helpers for job discovery, concurrent execution and fault injection."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

import chartsift
from chartsift.storage.journal import CommitLog


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose required parameters are exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(chartsift.__path__, "chartsift."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``work(name)`` to a thread pool for every selected test that uses the requesting fixture.

    Spark planning and scheduling dominate runtime on small tables, so running jobs concurrently saves minutes.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(work, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject a failure at the n-th commit and assert that the enclosed code raises it.

    The failure occurs after the data is written but before the commit is logged.
    """
    original_commit = CommitLog.commit
    lock = threading.Lock()
    attempts = []

    def commit_or_fail(commit_log: CommitLog, name: str, state: dict) -> None:
        with lock:
            attempts.append(name)
            if len(attempts) >= number:
                raise RuntimeError("stopped by the test")
        original_commit(commit_log, name, state)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(CommitLog, "commit", commit_or_fail)
        yield
