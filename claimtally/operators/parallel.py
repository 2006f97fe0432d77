"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CANCEL_INTERVAL_SECONDS = 0.1


def run_in_parallel(
    spark: SparkSession, names: Iterable[str], step: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``step`` concurrently for each name. On the first failure, cancel the other steps' jobs and re-raise."""
    job_tag = f"claimtally-{uuid.uuid4().hex}"

    def run_step(name: str) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return step(name)

    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in dict.fromkeys(names)
        }
        done, pending = wait(futures.values(), return_when=FIRST_EXCEPTION)
        # Cancel repeatedly, because a step that is between jobs will still submit its next one.
        while pending := [
            future for future in pending if not future.cancel() and not future.done()
        ]:
            spark.sparkContext.cancelJobsWithTag(job_tag)
            wait(pending, _CANCEL_INTERVAL_SECONDS)
    return {name: future.result() for name, future in futures.items() if future in done}
