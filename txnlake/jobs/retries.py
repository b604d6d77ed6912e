"""Retry logic for pipeline steps."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from txnlake.settings import RetryPolicy

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def with_retries(name: str, step: Callable[[], Result], policy: RetryPolicy) -> Result:
    """Run an idempotent step with retries, propagating the exception if the final attempt fails."""
    for attempt in range(1, policy.retries + 1):
        try:
            return step()
        except Exception:
            message = "%s failed on try %d; trying again in %s"
            log.warning(message, name, attempt, policy.delay, exc_info=True)
            time.sleep(policy.delay.total_seconds())
    return step()
