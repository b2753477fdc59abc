"""The log of a collection run: one JSON line per event, written while the run works.

Each line has the time, the event, a number ``n`` that belongs to it, the number of
keys of the run and a text for readers. Credentials are named by their position only.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import threading

from pyspark.sql import DataFrame, SparkSession

from linkharvest.sources.publishing import file_system

LOG_SCHEMA = "at string, event string, n bigint, n_total bigint, text string"
_log = logging.getLogger("linkharvest.jobs")


class RunLog:
    """Collects events and, given a path, appends each to that file at once. A context manager: the file is closed,
    and so complete, however the run ends."""

    def __init__(self, spark: SparkSession | None = None, path: str | None = None):
        self.events: list[dict] = []
        self.n_total = 0
        self._lock = threading.Lock()
        self._out = None
        if path is not None:
            fs, p = file_system(spark, path)
            self._out = fs.create(p, True)

    def add(self, event: str, n: int = 0, text: str = "") -> None:
        at = dt.datetime.now(dt.timezone.utc).isoformat(timespec="milliseconds")
        line = {"at": at, "event": event, "n": int(n), "n_total": self.n_total, "text": text}
        _log.info("%s %d of %d %s", event, n, self.n_total, text)
        with self._lock:
            self.events.append(line)
            if self._out is not None:
                self._out.write(bytearray(json.dumps(line) + "\n", "utf-8"))
                self._out.hflush()

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, *error) -> None:
        if self._out is not None:
            self._out.close()


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).json(path)
