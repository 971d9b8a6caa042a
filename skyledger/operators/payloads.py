"""Validation and flattening of landed weather API responses.

Every landed payload is classified exactly once: loaded (flattened into the
25 staging columns) or rejected with the first failing reason.  The work is
one narrow stage of JVM expressions per payload; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import payload as P
from skyledger.schemas import STAGING_COLUMNS

# Staging column <- (response path, value type).  Paths are relative to the
# document root.  Order is the staging order
# without ingestion_timestamp, which is the payload's landing time.
FIELDS = [
    ("city_name", "name", "string"),
    ("country", "sys.country", "string"),
    ("latitude", "coord.lat", "double"),
    ("longitude", "coord.lon", "double"),
    ("timezone", "timezone", "bigint"),
    ("temperature", "main.temp", "double"),
    ("feels_like", "main.feels_like", "double"),
    ("temp_min", "main.temp_min", "double"),
    ("temp_max", "main.temp_max", "double"),
    ("pressure", "main.pressure", "integer"),
    ("sea_level", "main.sea_level", "integer?"),
    ("grnd_level", "main.grnd_level", "integer?"),
    ("humidity", "main.humidity", "integer"),
    ("visibility", "visibility", "integer?"),
    ("cloud_percentage", "clouds.all", "integer"),
    ("wind_speed", "wind.speed", "double"),
    ("wind_degree", "wind.deg", "integer"),
    ("weather_id", "weather[0].id", "integer"),
    ("weather_main", "weather[0].main", "string"),
    ("weather_description", "weather[0].description", "string"),
    ("weather_icon", "weather[0].icon", "string"),
    ("observation_time", "dt", "epoch"),
    ("sunrise", "sys.sunrise", "epoch"),
    ("sunset", "sys.sunset", "epoch"),
]
# "integer?" fields may be absent (then 0); all others must be present.
REQUIRED_PATHS = [path for _, path, kind in FIELDS if kind != "integer?"]
INTEGER_PATHS = [(path, kind == "integer?") for _, path, kind in FIELDS
                 if kind.startswith("integer")]
EPOCH_PATHS = [path for _, path, kind in FIELDS if kind == "epoch"]
DEFAULTED_PATHS = [path for _, path, kind in FIELDS if kind == "integer?"]

REJECT_REASONS = ["fetch_failed", "not_json", "missing_field", "null_value", "bad_integer",
                  "time_out_of_range"]


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``_doc`` (strict variant, wrapped), ``is_json`` and ``_f`` (the read
    fields as a struct of variants) to landed payloads."""
    with_doc = payloads.withColumn("_doc", P.decode(F.col("body")))
    return (with_doc.withColumn("is_json", P.is_single_object(F.col("body"), F.col("_doc")))
            .withColumn("_f", P.response_fields(F.col("_doc"))))


def payload_parse(payloads: DataFrame) -> DataFrame:
    """Per payload: is the body exactly one JSON object, and how many top-level keys."""
    decoded = decode_payloads(payloads)
    return decoded.select(
        "payload_id", "layout", "is_json",
        F.when(F.col("is_json"), F.size(F.json_object_keys("body"))).cast("int")
        .alias("top_keys"))


def reject_reason(fields, is_json, http_status, body):
    """First failing check of a payload, NULL when it loads."""
    def v(path):
        return P.leaf(fields, path)
    missing = _any([~P.present(v(p)) for p in REQUIRED_PATHS])
    nulls = _any([P.explicit_null(v(p)) for p, _ in INTEGER_PATHS])
    bad_int = _any([P.present(v(p)) & ~P.explicit_null(v(p)) & ~P.integer_ok(v(p))
                    for p, _ in INTEGER_PATHS])
    out_of_range = _any([P.epoch_out_of_range(v(p)) for p in EPOCH_PATHS])
    return (F.when(F.coalesce(http_status != 200, F.lit(True)) | body.isNull(), "fetch_failed")
            .when(~is_json, "not_json")
            .when(missing, "missing_field")
            .when(nulls, "null_value")
            .when(bad_int, "bad_integer")
            .when(out_of_range, "time_out_of_range"))


def _field(fields, path, kind):
    value = P.leaf(fields, path)
    if kind == "epoch":
        return P.epoch_timestamp(value)
    if kind == "integer?":
        return F.coalesce(P.as_type(value, "bigint"), F.lit(0).cast("bigint"))
    if kind == "integer":
        return P.as_type(value, "bigint")
    return P.as_type(value, kind)


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Landed payloads with ``reject_reason`` (NULL when loadable), ``defaulted``
    (a loadable body lacked an optional field) and the staging columns."""
    decoded = decode_payloads(payloads)
    doc = F.col("_f")
    reason = reject_reason(doc, F.col("is_json"), F.col("http_status"), F.col("body"))
    defaulted = _any([~P.present(P.leaf(doc, p)) for p in DEFAULTED_PATHS])
    fields = [_field(doc, path, kind).alias(name) for name, path, kind in FIELDS]
    return decoded.select(
        "payload_id", "requested_city", "run_hour", "landed_at", "source_file", "layout",
        "http_status", "body", reason.alias("reject_reason"), defaulted.alias("defaulted"),
        *fields, F.col("landed_at").alias("ingestion_timestamp"))


def keep_where(classified: DataFrame, cond, cols: list[str]) -> DataFrame:
    """Rows of ``classified`` where ``cond`` holds, projected to ``cols``.

    Written as a generator over a zero- or one-element array rather than a
    filter: a filter would be pushed below the decode projection, and the
    optimizer would then inline the JSON decode into every field it reads.
    """
    row = F.struct(*[F.col(c) for c in cols])
    none = F.array_remove(F.array(row), row)
    return classified.select(F.inline(F.when(cond, F.array(row)).otherwise(none)))


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Flattened staging rows of the loadable payloads, keyed by payload id."""
    return keep_where(classified, F.col("reject_reason").isNull(),
                       ["payload_id", *STAGING_COLUMNS])


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantined payloads with their reason."""
    return keep_where(classified, F.col("reject_reason").isNotNull(),
                       ["payload_id", "requested_city", "run_hour", "reject_reason", "source_file"])


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    return loaded_rows(classify_payloads(payloads))


def named_conditions(payloads: DataFrame) -> DataFrame:
    """Every weather condition that a loadable response names, in staging columns.

    One row per element of the response's weather array whose id is an integer.
    Of the responses for one city and observation time only the latest landed
    counts, ties to the largest payload id.
    """
    decoded = decode_payloads(payloads)
    doc = F.col("_f")
    reason = reject_reason(doc, F.col("is_json"), F.col("http_status"), F.col("body"))
    element = F.transform(doc.getField("weather"), lambda w: F.struct(
        F.when(P.integer_ok(w["id"]), P.as_type(w["id"], "bigint")).alias("weather_id"),
        *[P.as_type(w[name], "string").alias(f"weather_{name}") for name in ("main", "description", "icon")]))
    keys = ["city_name", "country", "observation_time"]
    responses = decoded.select(
        "payload_id", "landed_at", reason.alias("reject_reason"), element.alias("conditions"),
        *[_field(doc, path, kind).alias(name) for name, path, kind in FIELDS if name in keys])
    latest = F.max(F.struct("landed_at", "payload_id", "conditions")).alias("_v")
    return (keep_where(responses, F.col("reject_reason").isNull(),
                       [*keys, "landed_at", "payload_id", "conditions"])
            .dropna(subset=keys).groupBy(*keys).agg(latest)
            .select(*keys, F.col("_v.landed_at").alias("ingestion_timestamp"), F.inline("_v.conditions"))
            .where("weather_id IS NOT NULL"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    return rejected_rows(classify_payloads(payloads)).drop("source_file")


def archivable(payloads: DataFrame) -> DataFrame:
    """Payloads the raw archive keeps: a 200 response whose body is a JSON
    object with ``sys.country`` present (NULL allowed).

    The archive is written before validation, so it is lenient: repeated keys
    (last wins) and NaN literals pass; truncated text does not.  A classified
    payload that loads has passed stricter checks, so its body is not read again.
    """
    strict = {"allowSingleQuotes": "false"}
    sys_text = F.from_json(F.col("body"), "sys string", strict).getField("sys")
    parts = F.from_json(P.sealed(F.col("body")), "array<string>", strict)
    whole = (F.size(parts) == 2) & (F.get(parts, 1) == F.md5("body"))
    country_present = F.coalesce(F.array_contains(F.json_object_keys(sys_text), "country"),
                                 F.lit(False))
    kept = ((F.col("http_status") == 200) & F.col("body").isNotNull()
            & P.object_shaped(F.col("body")) & whole & country_present)
    if "reject_reason" in payloads.columns:
        kept = F.when(F.col("reject_reason").isNull(), True).otherwise(kept)
    return payloads.where(kept)
