"""Fetch payer lists and contacts from a payout partner's API or from recorded responses."""

from __future__ import annotations

import html
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_directory.operators.groups import last_per_key
from payout_directory.operators.joins import join_on
from payout_directory.operators.ordering import with_row_number
from payout_directory.sources.directory import Directory
from payout_directory.sources.responses import IS_LIST, explode_entries, parse_responses
from payout_directory.storage import stage

# Endpoint, parameter and header names as defined by the partner API.
LIST_PATH = "/Inbound/API/payerlist"
LIST_COUNTRY_PARAMETER = "isocode"
LOOKUP_PATH = "/Inbound/API/poc"
LOOKUP_COUNTRY_PARAMETER = "CountryISOCode"
LOOKUP_PAYEE_PARAMETER = "Payee"
CREDENTIALS_HEADER = "Authentication"

_RESPONSE_SCHEMA = "country_code STRING, payee_code STRING, fetched_at TIMESTAMP_NTZ, elapsed_ms INT, http_status INT, body STRING"


class Partner(ABC):
    """A source of payer lists and contacts. Subclasses define how responses are fetched."""

    @abstractmethod
    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Add ``fetched_at``, ``elapsed_ms``, ``http_status`` and ``body`` to each ``(country_code, payee_code)``.

        A null ``payee_code`` requests the country's payer list. Materialize the result before using it, because
        every Spark action on it repeats the requests.
        """

    def runs(
        self, landing_zone: Directory, msb_id: int, country_code: str
    ) -> DataFrame:
        """Execute one run for a country, append all responses to ``partner_response`` and return the written rows."""
        list_request_df = landing_zone.spark.range(1).select(
            F.lit(country_code).alias("country_code"),
            F.lit(None).cast("string").alias("payee_code"),
        )
        payer_list_df = stage(self.answer(list_request_df))
        responses_df = payer_list_df.unionByName(
            stage(self.answer(contact_requests(payer_list_df)))
        )
        max_response_id, max_run_id = _get_max_ids(landing_zone)
        numbered_df = with_row_number(
            responses_df, ["payee_code"], "response_id", first=max_response_id + 1
        )
        run_df = numbered_df.withColumns(
            {"run_id": F.lit(max_run_id + 1), "msb_id": F.lit(msb_id)}
        )
        return landing_zone.append("partner_response", run_df)


@dataclass(frozen=True)
class RecordedPartner(Partner):
    """Replays previously landed responses without network access."""

    responses: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the latest recorded response to each request, successful or not, or status 404 if there is none."""
        join_keys = ["country_code", "payee_code"]
        latest_df = last_per_key(
            self.responses.drop("run_id", "msb_id"), join_keys, ["response_id"]
        )
        return join_on(requests_df, latest_df, join_keys, "left").selectExpr(
            *join_keys,
            "fetched_at",
            "elapsed_ms",
            "IF(response_id IS NULL, 404, http_status) AS http_status",
            "body",
        )

    def runs(
        self,
        landing_zone: Directory,
        msb_id: int | None = None,
        country_code: str | None = None,
    ) -> DataFrame:
        """Return the recorded runs unchanged, optionally filtered by partner company and country."""
        filtered_df = self.responses
        for column, value in (("msb_id", msb_id), ("country_code", country_code)):
            if value is not None:
                filtered_df = filtered_df.where(F.col(column) == value)
        return filtered_df


@dataclass(frozen=True)
class Credentials:
    """API access and secret tokens. They never appear in a ``repr``, query plan or table."""

    access_token: str = field(repr=False)
    secret_token: str = field(repr=False)

    def header_value(self) -> str:
        """Format both tokens as the authentication header value."""
        return f"{self.access_token}:{self.secret_token}"

    def redact(self, text: str) -> str:
        """Redact both tokens from ``text``, including their URL-, JSON- and HTML-escaped forms."""
        token_variants = set()
        for token in filter(
            None, (self.header_value(), self.access_token, self.secret_token)
        ):
            json_escaped = json.dumps(token)[1:-1]
            url_encoded = (
                urllib.parse.quote(token),
                urllib.parse.quote(token, safe=""),
                urllib.parse.quote_plus(token),
            )
            token_variants |= {
                token,
                *url_encoded,
                json_escaped,
                json_escaped.replace("/", "\\/"),
                html.escape(token),
            }
        pattern = "|".join(
            map(re.escape, sorted(token_variants, key=len, reverse=True))
        )
        return re.sub(pattern, "[credentials]", text, flags=re.IGNORECASE)


def send_over_http(
    request: urllib.request.Request, timeout_seconds: float
) -> tuple[int, str]:
    """Send a request and return its status and body. Reading the body past the deadline raises ``TimeoutError``."""
    deadline = time.monotonic() + timeout_seconds
    try:
        response = urllib.request.urlopen(request, timeout=timeout_seconds)
    except urllib.error.HTTPError as error_response:
        response = error_response
    body = bytearray()
    with response:
        while chunk := response.read1(1 << 16):
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"no complete answer within {timeout_seconds} seconds"
                )
            body += chunk
    return response.status, body.decode(errors="replace")


@dataclass(frozen=True)
class WebPartner(Partner):
    """Calls the partner API from the executors. ``send`` is the pluggable HTTP transport for a single request."""

    base_url: str
    credentials: Credentials
    max_concurrent_calls: int = 8
    timeout_seconds: float = 30.0
    send: Callable[[urllib.request.Request, float], tuple[int, str]] = send_over_http

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Send the requests sequentially within each of ``max_concurrent_calls`` partitions.

        A timeout or connection error produces null response fields, which fails its run but not the Spark job.
        """

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    map(self._call, batch["country_code"], batch["payee_code"])
                )

        repartitioned_df = requests_df.repartition(
            self.max_concurrent_calls, "country_code", "payee_code"
        )
        return repartitioned_df.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)

    def _call(self, country_code: str, payee_code: str | None) -> tuple:
        request_metadata = (country_code, payee_code, datetime.now())
        start_time = time.monotonic()
        try:
            status, body = self.send(
                self._request(country_code, payee_code), self.timeout_seconds
            )
        except (OSError, HTTPException):
            return (*request_metadata, None, None, None)
        # Redact credentials because error pages sometimes echo the request headers.
        return (
            *request_metadata,
            int((time.monotonic() - start_time) * 1000),
            status,
            self.credentials.redact(body),
        )

    def _request(
        self, country_code: str, payee_code: str | None
    ) -> urllib.request.Request:
        if payee_code is None:
            query = urllib.parse.urlencode({LIST_COUNTRY_PARAMETER: country_code})
            path = f"{LIST_PATH}?{query}"
            form_data = None
            content_type = "application/json"
        else:
            fields = {
                LOOKUP_COUNTRY_PARAMETER: country_code,
                LOOKUP_PAYEE_PARAMETER: payee_code,
            }
            path = LOOKUP_PATH
            form_data = urllib.parse.urlencode(fields).encode()
            content_type = "application/x-www-form-urlencoded"
        request = urllib.request.Request(
            self.base_url.rstrip("/") + path, form_data, {"Content-Type": content_type}
        )
        request.add_unredirected_header(
            CREDENTIALS_HEADER, self.credentials.header_value()
        )
        return request


def contact_requests(responses_df: DataFrame) -> DataFrame:
    """Build one contact request per distinct country and payee in the payer lists in ``responses_df``."""
    entries_df = explode_entries(
        parse_responses(responses_df.where(IS_LIST)), "country_code"
    )
    return (
        entries_df.select("country_code", "payee_code")
        .where("payee_code IS NOT NULL")
        .distinct()
    )


def _get_max_ids(landing_zone: Directory) -> tuple[int, int]:
    if not landing_zone.has("partner_response"):
        return 0, 0
    responses_df = landing_zone.read("partner_response")
    return tuple(
        responses_df.selectExpr(
            "coalesce(max(response_id), 0)", "coalesce(max(run_id), 0)"
        ).first()
    )
