"""Fault injection that simulates executor loss in a local Spark session."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_LOCAL_EXECUTOR = "driver"


@contextmanager
def losing_work(
    spark: SparkSession, pause: float = 0.3, growth: float = 1.25
) -> Iterator[Counter]:
    """Repeatedly kill running tasks and drop all shuffle output, counting kills under ``tasks``.

    Spark must recompute the lost work. The pause grows each time, so every job eventually finishes.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    kill_counts = Counter()
    running_task_ids = jvm_context.taskScheduler().taskIdToTaskSetManager().keySet()

    def inject_faults(pause: float) -> None:
        while not stop_event.wait(pause):
            while running_task_ids.isEmpty() and not stop_event.wait(0.02):
                pass
            jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                _LOCAL_EXECUTOR
            )
            for task_id in running_task_ids.toArray():
                kill_counts["tasks"] += jvm_context.killTaskAttempt(
                    task_id, False, "lost on purpose"
                )
            pause *= growth

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults, pause)
        try:
            yield kill_counts
        finally:
            stop_event.set()
        future.result()
