"""Calling a JSON web API once per row of a request table.

Requests are spread over ``partitions`` tasks; each task calls the API for
its rows through a *transport* (a function from one request to one reply),
with a bounded number of retries.  Every request yields exactly one row
``(request_id, status, body, error)``; a failure is a row, never an
exception.  The transport is a parameter, so tests run without a network and
production can add authentication or rate limits.  :func:`rest_calls` keeps every
call instead of the last one of each request.  Request URLs may carry
API keys, so they are never logged or returned.

Persist or write the result once: every evaluation of the DataFrame calls
the API again.
"""

from __future__ import annotations

import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL_SCHEMA = "request_id bigint, attempt int, status int, body string, error string, accepted boolean"

Transport = Callable[[dict[str, Any]], tuple[int | None, str | None]]


_QUERY_STRING = re.compile(r"\?[^\s'\"]*")


def _redact(message: str) -> str:
    """Error text with URL query strings removed, as they may carry API keys."""
    return _QUERY_STRING.sub("?<redacted>", message)


def http_get_transport(base_url: str, static_params: dict[str, str] | None = None,
                       timeout: float = 30.0) -> Transport:
    """GET ``base_url`` with the request's ``params`` (a dict) merged with ``static_params``."""

    def call(request: dict[str, Any]) -> tuple[int | None, str | None]:
        params = dict(static_params or {})
        params.update(request.get("params") or {})
        url = base_url + ("?" + urllib.parse.urlencode(params) if params else "")
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")

    return call


def http_post_transport(url: str, headers: dict[str, str] | None = None, timeout: float = 30.0) -> Transport:
    """POST the request's ``params`` to ``url`` as a JSON body."""

    def call(request: dict[str, Any]) -> tuple[int | None, str | None]:
        body = json.dumps(request.get("params") or {}).encode()
        sent = urllib.request.Request(url, body, {"Content-Type": "application/json", **(headers or {})}, method="POST")
        try:
            with urllib.request.urlopen(sent, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")

    return call


def _answered(status: int | None, body: str | None) -> bool:
    return status is not None and status < 500


def _fetch_all(transport: Transport, accept: Callable[[int | None, str | None], bool], retries: int, backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rec in batch.to_dict("records"):
                params = rec.get("params")
                request = {"request_id": rec["request_id"],
                           "params": json.loads(params) if isinstance(params, str) else params}
                for attempt in range(1, retries + 2):
                    status, body, error = None, None, None
                    try:
                        status, body = transport(request | {"attempt": attempt})
                    except Exception as exc:
                        error = _redact(f"{type(exc).__name__}: {exc}")
                    accepted = error is None and accept(status, body)
                    out.append((rec["request_id"], attempt, status, body, error, accepted))
                    if accepted:
                        break
                    if attempt <= retries:
                        time.sleep(backoff * 2 ** (attempt - 1))
            yield pd.DataFrame(out, columns=[field.split()[0] for field in CALL_SCHEMA.split(", ")]).astype(
                {"request_id": "int64", "attempt": "int32", "status": "Int32", "accepted": bool})
    return run


def rest_calls(requests: DataFrame, transport: Transport, accept: Callable[[int | None, str | None], bool] = _answered,
               partitions: int = 8, retries: int = 2, backoff: float = 1.0) -> DataFrame:
    """One row per call made for ``requests(request_id, params)``: its attempt from 1, reply or error, and whether it was accepted.

    A call that ``accept(status, body)`` refuses, or that fails, is repeated up to ``retries`` times with exponential
    backoff; none follows an accepted one.  The transport finds the number of the attempt in its request.
    """
    spread = requests.select("request_id", "params").repartition(partitions)
    return spread.mapInPandas(_fetch_all(transport, accept, retries, backoff), CALL_SCHEMA)


def rest_scan(requests: DataFrame, transport: Transport, partitions: int = 8, retries: int = 2,
              backoff: float = 1.0) -> DataFrame:
    """One reply row per request: ``requests`` holds ``request_id`` and ``params`` (JSON text of query parameters).

    Server errors (5xx) and transport exceptions are retried ``retries``
    times with exponential backoff; the last reply or error is kept.
    """
    calls = rest_calls(requests, transport, _answered, partitions, retries, backoff)
    last = F.col("accepted") | (F.col("attempt") == retries + 1)
    return calls.filter(last).select("request_id", "status", "body", "error")
