"""JSON-lines snapshot export: one compact line per valid response.

Lines go to files named ``weather_raw_{yyyyMMdd_HHmmss}.jsonl`` after the UTC
second the response landed, one file per second.  Spark's file writers
cannot choose file names, so rows are shuffled by that second and each task
writes its seconds' files through ``pyarrow.fs`` (local, HDFS or object
store alike), first under a temporary name, then moved into place, so a
retried task simply rewrites the same file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timefns import utc_stamp
from skyledger.operators.payloads import decode_payloads, keep_where

SNAPSHOT_PREFIX = "weather_raw_"


def snapshot_lines(payloads: DataFrame) -> DataFrame:
    """(payload_id, line, stamp) for every 200 response whose body is one JSON object.

    The line re-encodes the decoded value on one line: key order, spacing and
    number spelling may differ from the body, the value does not.
    """
    decoded = decode_payloads(payloads).select(
        "payload_id", "http_status", "is_json",
        F.to_json(F.variant_get(F.col("_doc"), "$[0]", "variant")).alias("line"),
        utc_stamp(F.col("landed_at")).alias("stamp"))
    return keep_where(decoded, (F.col("http_status") == 200) & F.col("is_json"),
                      ["payload_id", "line", "stamp"])


def _file_writer(out_dir: str):
    def write(batches):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(out_dir)
        fs.create_dir(base, recursive=True)
        frames = [b.to_pandas() if hasattr(b, "to_pandas") else b for b in batches]
        import pandas as pd

        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        for stamp, group in rows.groupby("stamp", sort=True):
            group = group.sort_values("payload_id")
            data = "".join(line + "\n" for line in group["line"]).encode("utf-8")
            final = f"{base}/{SNAPSHOT_PREFIX}{stamp}.jsonl"
            tmp = f"{base}/.{SNAPSHOT_PREFIX}{stamp}.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(tmp) as out:
                out.write(data)
            fs.move(tmp, final)
            yield pd.DataFrame({"stamp": [stamp], "lines": [len(group)]})
    return write


def write_snapshots(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``snapshot_lines`` rows as one file per landed second; returns
    (stamp, lines) per written file.  The caller triggers it with an action."""
    return (lines.repartition("stamp")
            .mapInPandas(_file_writer(out_dir), "stamp string, lines long"))
