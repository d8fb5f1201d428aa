"""A classifier that runs behind an HTTP service and is called from the executors."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from functools import partial

from tocsin.models.batched import BatchedModel

# Transient gateway errors that clear once the service recovers. Other statuses are not retried.
RETRYABLE_STATUSES = (502, 503, 504)


def service_classifier(
    url: str, timeout: float = 60, batch_size: int = 1000
) -> BatchedModel:
    """Build a model that POSTs ``{"inputs": [...]}`` to ``url`` and reads ``{"labels": [...]}``."""
    return BatchedModel(
        lambda: partial(request_labels, url, timeout), batch_size=batch_size
    )


def request_labels(url: str, timeout: float, titles: list[str]) -> list[str]:
    """Request labels for one batch of titles. Retryable failures raise ``ConnectionError``."""
    body = json.dumps({"inputs": titles}).encode()
    request = urllib.request.Request(url, body, {"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return [str(label) for label in json.load(response)["labels"]]
    except urllib.error.URLError as exc:
        if (
            isinstance(exc, urllib.error.HTTPError)
            and exc.code not in RETRYABLE_STATUSES
        ):
            raise
        raise ConnectionError(str(exc)) from exc
