"""Rate-limited HTTP requests to external services from a fixed number of tasks."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.sources.responses import HTTP_OK, LOOKUP_KINDS
from citeloom.workspace import materialize, shared_folder

log = logging.getLogger(__name__)

# Sentinel status for a request that received no HTTP response.
NO_RESPONSE_STATUS = 0
RETRYABLE_STATUSES = frozenset({NO_RESPONSE_STATUS, 429, 500, 502, 503, 504})

_CONF_PREFIX = "spark.citeloom.services"
_CALL_SCHEMA = "kind string, query_text string, fetched_at timestamp_ntz, http_status int, body string"
_CALL_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "query_text": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str | None]:
    """Send a GET request and return the status and body. HTTP and network errors are returned, not raised."""
    try:
        with urlopen(url, timeout=timeout) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status or HTTP_OK, response.read().decode(
                charset, "replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


@dataclass(frozen=True)
class Services:
    """External service configuration: one URL template with a ``{query}`` placeholder per query kind.

    ``calls_per_second`` is the rate limit across all ``connections``. URLs may contain API keys, so ``repr`` omits them.
    """

    urls: Mapping[str, str] = field(repr=False)
    connections: int = 4
    calls_per_second: float = 4.0
    attempts: int = 3
    get: Callable[[str], tuple[int, str | None]] = http_get

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Services":
        """Load the configuration from ``spark.citeloom.services.<kind>.url`` and ``...services.callsPerSecond``."""
        urls = {
            kind: spark.conf.get(f"{_CONF_PREFIX}.{kind}.url", None)
            for kind in ("title", *LOOKUP_KINDS)
        }
        if missing := [kind for kind, url in urls.items() if not url]:
            log.warning(
                "No %s.<kind>.url is set for %s, so those questions are not asked",
                _CONF_PREFIX,
                missing,
            )
        rate_limit = float(
            spark.conf.get(f"{_CONF_PREFIX}.callsPerSecond", str(cls.calls_per_second))
        )
        return cls(
            {kind: url for kind, url in urls.items() if url},
            calls_per_second=rate_limit,
        )


def get_response_cache_dir(spark: SparkSession) -> str:
    """Return the persistent cache path: ``spark.citeloom.services.answers``, or a default in the shared directory."""
    return (
        spark.conf.get(f"{_CONF_PREFIX}.answers", None)
        or f"{shared_folder(spark).rstrip('/')}/citeloom-answers"
    )


def fetch_responses(queries: DataFrame, services: Services) -> DataFrame:
    """Send each ``query_text`` to the service for its ``kind`` and return one row per attempt, including failures.

    Transient failures are retried with exponential backoff. The result is materialized before it is returned,
    so downstream actions never repeat the requests.
    """

    def fetch_with_retries(kind: str, query: str) -> Iterator[dict]:
        for attempt in range(services.attempts):
            time.sleep(services.connections / services.calls_per_second * 2**attempt)
            status, body = services.get(
                services.urls[kind].replace("{query}", quote(query, safe=""))
            )
            now = datetime.now(UTC).replace(tzinfo=None)
            yield {
                "kind": kind,
                "query_text": query,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            if status not in RETRYABLE_STATUSES:
                break

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, query in zip(*batch.to_pydict().values()):
                yield pa.RecordBatch.from_pylist(
                    list(fetch_with_retries(kind, query)), _CALL_ARROW_SCHEMA
                )

    requests = queries.filter(col("kind").isin(list(services.urls))).select(
        "kind", "query_text"
    )
    return materialize(
        requests.repartition(services.connections).mapInArrow(
            fetch_partition, _CALL_SCHEMA
        ),
        "service-calls",
    )
