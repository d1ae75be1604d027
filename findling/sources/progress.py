"""Durable checkpoints for the completed steps of a long-running job."""

import logging
import time
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from findling.errors import NotPublishedError
from findling.sources import storage

log = logging.getLogger(__name__)


class StepCheckpointStore:
    """Stores the result of each completed step in its own JSON checkpoint file."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        retries: int = 0,
        retry_delay_seconds: float = 0,
    ):
        self.spark = spark
        self.folder = checkpoint_dir
        self.retries = retries
        self.retry_delay_seconds = retry_delay_seconds

    def is_done(self, step: str) -> bool:
        """Return whether the step has a checkpoint."""
        return storage.exists(self.spark, self._file(step))

    def record(self, step: str, result: Any) -> None:
        """Mark the step as completed and save its result."""
        storage.write_json(self.spark, self._file(step), result)

    def result(self, step: str) -> Any:
        """Return the saved result of a completed step."""
        if not self.is_done(step):
            raise NotPublishedError(f"step {step!r} of {self.folder} has not finished")
        return storage.read_json(self.spark, self._file(step))

    def results(self, prefix: str) -> list[Any]:
        """Return the results of completed steps whose names start with ``prefix``, ordered by name."""
        names = storage.list_directory(self.spark, self.folder)
        return [
            storage.read_json(self.spark, f"{self.folder}/{name}")
            for name in names
            if name.startswith(prefix)
        ]

    def once(self, step: str, step_fn: Callable[[], Any]) -> Any:
        """Return the step's result, running the idempotent ``step_fn`` with retries if there is no checkpoint."""
        if self.is_done(step):
            return self.result(step)
        for retries_left in reversed(range(self.retries + 1)):
            try:
                result = step_fn()
                break
            except Exception:
                if not retries_left:
                    raise
                log.exception(
                    "step %r failed; trying again in %s seconds",
                    step,
                    self.retry_delay_seconds,
                )
                time.sleep(self.retry_delay_seconds)
        self.record(step, result)
        return result

    def _file(self, step: str) -> str:
        return f"{self.folder}/{step}.json"
