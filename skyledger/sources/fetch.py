"""Fetch current weather for every roster city: one request per city.

The requests run on executors through ``mapInPandas`` with a caller-supplied
``fetch(city) -> (http_status, body)`` function (it may raise).  A failure
becomes a landed payload with its error text and no body, so it skips that
city only.  Write the result once (e.g. to the landing folder) before using
it twice, or the service is asked again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import WEATHER_PAYLOADS

def request_urls(roster: DataFrame, url_template: str,
                 api_key_column: str = "api_key") -> DataFrame:
    """(city, request_url) for every distinct roster city.

    ``url_template`` is a printf-style URL with two ``%s``: the city
    (percent-encoded here) and the API key, read from ``api_key_column`` so the
    key never appears in code or plans as a literal.
    """
    return (roster.select("city", api_key_column).distinct()
            .select("city", F.format_string(url_template, F.url_encode("city"),
                                            F.col(api_key_column)).alias("request_url")))


def fetch_payloads(roster: DataFrame, fetch: Callable[[str], tuple], run_hour: datetime,
                   parallelism: int | None = None) -> DataFrame:
    """Landed payloads of one poll of every distinct roster city."""
    cities = roster.select(F.col("city").alias("requested_city")).distinct()
    if parallelism:
        cities = cities.repartition(parallelism)
    hour = run_hour if run_hour.tzinfo else run_hour.replace(tzinfo=timezone.utc)

    def poll(batches):
        import pandas as pd

        for batch in batches:
            out = []
            for city in batch["requested_city"]:
                status, body, error = None, None, None
                try:
                    status, body = fetch(city)
                except Exception as exc:  # one city's failure skips that city only
                    error = f"{type(exc).__name__}: {exc}"
                if status is not None and status != 200 and error is None:
                    error = f"HTTP {status}"
                out.append({"requested_city": city, "http_status": status,
                            "fetch_error": error, "body": body,
                            "landed_at": datetime.now(timezone.utc)})
            yield pd.DataFrame(out, columns=["requested_city", "http_status", "fetch_error",
                                             "body", "landed_at"])

    # ``poll`` refers to nothing of this package, so executors need not import it.
    fetched = cities.mapInPandas(
        poll, "requested_city string, http_status int, fetch_error string, body string, "
              "landed_at timestamp")
    source_file = F.format_string("weather_%s_%s.json", F.col("requested_city"),
                                  F.lit(f"{hour:%Y%m%d_%H}"))
    return fetched.select(
        F.xxhash64("requested_city", F.lit(hour.isoformat())).alias("payload_id"),
        "requested_city", F.lit(hour).alias("run_hour"), "landed_at",
        source_file.alias("source_file"),
        F.lit("indented").alias("layout"), "http_status", "fetch_error", "body"
    ).select(*WEATHER_PAYLOADS.names)
