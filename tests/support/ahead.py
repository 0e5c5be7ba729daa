"""Run the jobs of parametrized tests concurrently, since a small job only uses one core."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def started_ahead(request, run: Callable[[str], object]) -> Iterator[dict[str, Future]]:
    """Submit `run(job)` for each distinct `job` parameter and yield the futures, keyed by job.

    Only selected tests that use the requesting fixture are considered.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    try:
        # Test modules list their slowest jobs last, so submit in reverse to start those first.
        yield {job: pool.submit(run, job) for job in reversed(jobs)}
    finally:
        pool.shutdown(cancel_futures=True)
