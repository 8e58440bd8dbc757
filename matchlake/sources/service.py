"""Live and replay clients for the statistics service. Both process a DataFrame of requests."""

import http.client
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.functions.binding import built_once
from matchlake.functions.json_values import is_valid_json
from matchlake.operators.merge import semi_join
from matchlake.operators.ranking import top_n_per_key
from matchlake.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

HTTP_TOO_MANY_REQUESTS = 429
_MAX_BACKOFF_SECONDS = 300

# Takes a URL and returns (status, body), or (None, None) if no response was received.
Transport = Callable[[str], tuple[int | None, str | None]]

# The request's columns plus those in ``_RESPONSE_FIELDS``.
Response = dict[str, Any]
_RESPONSE_FIELDS = {"responded_at": "timestamp_ntz", "status": "int", "body": "string"}

# Temporary column that holds a request's recorded response until it is replayed.
_RECORDED_RESPONSE_COLUMN = "_recorded_answer"

# Called once per partition. Returns a callback that gets each response on arrival and may save it.
ResponseSaverFactory = Callable[[], Callable[[Response], bool]]


@built_once
def is_good_answer() -> Column:
    """Return whether ``status`` is below 400 and ``body`` is valid JSON. Never null."""
    return when(col("status") < 400, is_valid_json(col("body"))).otherwise(False)


class Service(Protocol):
    """A service client with ``lanes`` concurrent connections, rate limited if ``is_paced``."""

    lanes: int
    is_paced: bool

    def ask(
        self,
        requests: DataFrame,
        attempt: int,
        pause_seconds: float,
        saver_factory: ResponseSaverFactory | None = None,
    ) -> DataFrame:
        """Request each row's ``url`` and add ``responded_at``, ``status`` and ``body``.

        With a ``saver_factory``, the saver's result for each response is added as ``is_kept``.
        """

    def wait(self, seconds: float) -> None:
        """Give the service time to recover before retrying."""


def _fetch_sequentially(
    requests: DataFrame,
    fetch: Callable[[Response], Response],
    pause_seconds: float,
    sleep: Callable[[float], None],
    max_backoff_seconds: float,
    saver_factory: ResponseSaverFactory | None,
) -> DataFrame:
    """Process each partition's requests sequentially, pausing after each one.

    Each partition adds its own backoff, which doubles on HTTP 429 and halves on any other response.
    """
    column_types = {
        **dict(requests.dtypes),
        **_RESPONSE_FIELDS,
        **({"is_kept": "boolean"} if saver_factory else {}),
    }
    schema = StructType.fromDDL(", ".join(map(" ".join, column_types.items())))
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        save_response = saver_factory() if saver_factory else None
        backoff = 0
        for response in map(
            fetch, (row for batch in batches for row in batch.to_pylist())
        ):
            if save_response:
                response["is_kept"] = save_response(response)
            yield pa.RecordBatch.from_pylist([response], arrow_schema)
            is_throttled = response["status"] == HTTP_TOO_MANY_REQUESTS
            backoff = (
                min(max(2 * backoff, 1), max_backoff_seconds)
                if is_throttled
                else backoff // 2
            )
            sleep(pause_seconds + backoff)

    return requests.mapInArrow(fetch_partition, schema)


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses: the n-th attempt at a URL gets its n-th response.

    Responses are returned without delay unless ``is_paced`` is set, in which case they are
    replayed across ``lanes`` rate-limited partitions.
    """

    responses: DataFrame
    lanes: int = 4
    is_paced: bool = False

    def looked_up(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Join ``requests`` to their recorded responses so that ``ask`` can skip the lookup."""
        matching_responses = semi_join(self.responses, requests, ["url"])
        ranked = top_n_per_key(
            matching_responses, ["url"], ["responded_at", "call_id"], attempt
        )
        response_struct = struct(*_RESPONSE_FIELDS).alias(_RECORDED_RESPONSE_COLUMN)
        attempt_responses = ranked.where(col("place") == attempt).select(
            "url", response_struct
        )
        return requests.join(attempt_responses, "url", "left")

    def ask(
        self,
        requests: DataFrame,
        attempt: int,
        pause_seconds: float,
        saver_factory: ResponseSaverFactory | None = None,
    ) -> DataFrame:
        if _RECORDED_RESPONSE_COLUMN not in requests.columns:
            requests = self.looked_up(requests, attempt)
        responses = requests.select("*", f"{_RECORDED_RESPONSE_COLUMN}.*").drop(
            _RECORDED_RESPONSE_COLUMN
        )
        if self.is_paced:
            repartitioned = responses.repartition(self.lanes, "url")
            return _fetch_sequentially(
                repartitioned, dict, pause_seconds, time.sleep, 0, saver_factory
            )
        return (
            _fetch_sequentially(responses, dict, 0, time.sleep, 0, saver_factory)
            if saver_factory
            else responses
        )

    def wait(self, seconds: float) -> None:
        """Do nothing, since replayed requests need no retry delay."""


@dataclass(frozen=True)
class HttpGet:
    """A transport that sends GET requests. Pass credentials in ``headers``."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(url, headers=dict(self.headers))
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None


def _send_request(transport: Transport, request: Response) -> Response:
    status, body = transport(request["url"])
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return {**request, "responded_at": now, "status": status, "body": body}


@dataclass(frozen=True)
class LiveService:
    """Calls the service from ``lanes`` tasks, each sending one request at a time.

    A lock serializes the request batches of extracts that share this instance. This caps open
    connections at ``lanes``, regardless of cluster size or the number of concurrent extracts.
    """

    transport: Transport = HttpGet()
    lanes: int = 4
    sleep: Callable[[float], None] = time.sleep
    is_paced: bool = field(default=True, init=False)
    _turn: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def ask(
        self,
        requests: DataFrame,
        attempt: int,
        pause_seconds: float,
        saver_factory: ResponseSaverFactory | None = None,
    ) -> DataFrame:
        responses = _fetch_sequentially(
            requests.repartition(self.lanes),
            partial(_send_request, self.transport),
            pause_seconds,
            self.sleep,
            _MAX_BACKOFF_SECONDS,
            saver_factory,
        )
        with self._turn:
            return materialize(responses)

    def wait(self, seconds: float) -> None:
        self.sleep(seconds)
