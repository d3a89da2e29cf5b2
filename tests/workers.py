"""Run test modules in parallel worker processes.

Tests on small tables are dominated by single-threaded query planning. Set ``TEST_WORKERS=1`` to run them serially.
"""

from __future__ import annotations

import multiprocessing
import os
from itertools import groupby
from multiprocessing.connection import Connection, wait

import pytest
from _pytest.runner import runtestprotocol

Modules = list[list[pytest.Item]]


def _run_worker(config: pytest.Config, modules: Modules, parent: Connection) -> None:
    """Run each module the parent assigns, sending back each test's reports and then None to signal completion."""
    capture_manager = config.pluginmanager.getplugin("capturemanager")
    capture_manager.stop_global_capturing()
    capture_manager.start_global_capturing()
    while True:
        tests = modules[parent.recv()]
        # Passing the session as the last nextitem tears down all but session-scoped fixtures, which keeps Spark alive.
        for test, next_item in zip(tests, [*tests[1:], tests[0].session], strict=True):
            reports = runtestprotocol(test, log=False, nextitem=next_item)
            parent.send(
                [
                    config.hook.pytest_report_to_serializable(
                        config=config, report=report
                    )
                    for report in reports
                ]
            )
        parent.send(None)


def run_tests_in_parallel(session: pytest.Session) -> bool | None:
    """Run the session's tests in parallel, or return None to fall back to pytest's default test loop."""
    config = session.config
    modules = [
        list(tests) for _, tests in groupby(session.items, lambda test: test.path)
    ]
    num_workers = min(
        int(os.environ.get("TEST_WORKERS", min(4, os.cpu_count() // 2))), len(modules)
    )
    if (
        num_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or not hasattr(os, "fork")
    ):
        return None
    # Pytest clears its base temp directory on first use, which must happen before any worker writes there.
    config._tmp_path_factory.getbasetemp()
    context = multiprocessing.get_context("fork")
    pending_modules = list(range(len(modules)))
    workers = {}
    for _ in range(num_workers):
        parent_conn, child_conn = context.Pipe()
        workers[parent_conn] = context.Process(
            target=_run_worker, args=(config, modules, child_conn), daemon=True
        )
        workers[parent_conn].start()
        child_conn.close()
        parent_conn.send(pending_modules.pop())
    while workers:
        for conn in wait(list(workers)):
            reports = conn.recv()
            for data in reports or []:
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=data
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                raise session.Failed(session.shouldfail)
            if reports is None and pending_modules:
                conn.send(pending_modules.pop())
            elif reports is None:
                workers.pop(conn).terminate()
    return True
