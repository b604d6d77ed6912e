"""Fault injection helpers that simulate job crashes and lost shuffle output."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

from pyspark.sql import SparkSession


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def failing(
    owner: type,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    *,
    after: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``Stopped`` if its positional arguments satisfy ``when``.

    If ``after`` is set, the original method runs before the exception is raised.
    """
    original = getattr(owner, method)

    def wrapper(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(method)

    with patch.object(owner, method, wrapper):
        yield


@contextmanager
def losing_shuffles(spark: SparkSession, pause: float = 1.0) -> Iterator[None]:
    """Simulate losing the only worker whenever a new shuffle has output.

    Spark then discards all shuffle output and reruns the map tasks. Losses are at least ``pause``
    seconds apart. Fails if no shuffle output was lost, since recovery would not have been tested.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()
    finished = Event()

    def get_latest_shuffle_id() -> int:
        return max(
            map(int, tracker.shuffleStatuses().keys().mkString(" ").split()), default=-1
        )

    def inject_worker_losses(last_lost_id: int) -> int:
        loss_count = 0
        while not finished.wait(0.005):
            shuffle_id = get_latest_shuffle_id()
            if shuffle_id > last_lost_id and tracker.getNumAvailableOutputs(shuffle_id):
                sc.dagScheduler().workerRemoved("worker", host, "lost for a test")
                last_lost_id = shuffle_id
                loss_count = loss_count + 1
                finished.wait(pause)
        return loss_count

    with ThreadPoolExecutor() as pool:
        future = pool.submit(inject_worker_losses, get_latest_shuffle_id())
        try:
            yield
        finally:
            finished.set()
    assert future.result(), "no shuffle was lost"
