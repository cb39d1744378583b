"""The point-of-sale API as a Spark data source.

Each extraction window becomes one input partition; the executor that owns it
requests page 0, 1, 2, ... until an empty page, so windows are fetched in
parallel and no record passes through the driver.  Snapshot endpoints (stores,
machines, customers) are read as a single partition.  The transport is
pluggable:

* ``file:<folder>`` reads ``<folder>/<endpoint>/<window_no>/page-<n>.json``
  (a JSON list per page; a missing page ends the window) -- for replays and
  tests;
* ``http:<base url>`` requests ``<base>/<endpoint>?inicio=..&fim=..&pagina=n&quantidade=size``
  with a 60 s timeout; any status but 200 fails the task, which Spark retries.

Rows come out as ``(endpoint, window_no, page_no, item_no, payload)`` with the
payload exactly as received.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "pos_api"
SCHEMA = "endpoint string, window_no int, page_no int, item_no int, payload string"
REQUEST_TIMEOUT_SECONDS = 60


class WindowPartition(InputPartition):
    def __init__(self, window_no: int, start: str | None, end: str | None):
        super().__init__(window_no)
        self.window_no = window_no
        self.start = start
        self.end = end


def _fetch_page(transport: str, endpoint: str, part: WindowPartition, page: int, size: int, api_key: str | None) -> list:
    kind, _, where = transport.partition(":")
    if kind == "file":
        import os

        path = os.path.join(where, endpoint, str(part.window_no), f"page-{page}.json")
        if not os.path.exists(path):
            return []
        with open(path, encoding="utf-8") as fh:
            return json.load(fh)
    if kind == "http" or kind == "https":
        import urllib.parse
        import urllib.request

        params = {"pagina": page, "quantidade": size}
        if part.start is not None:
            params.update({"inicio": part.start, "fim": part.end})
        url = f"{transport}/{endpoint}?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(url, headers={"x-api-key": api_key} if api_key else {})
        with urllib.request.urlopen(request, timeout=REQUEST_TIMEOUT_SECONDS) as response:
            if response.status != 200:
                raise RuntimeError(f"{url}: HTTP {response.status}")
            return json.loads(response.read().decode("utf-8"))
    raise ValueError(f"unknown transport {transport!r}")


class PosApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.transport = options["transport"]
        self.page_size = int(options.get("page_size", "1000"))
        self.api_key = options.get("api_key")
        self.snapshot = options.get("snapshot", "false").lower() == "true"
        self.windows = json.loads(options.get("windows", "[]"))

    def partitions(self) -> Sequence[InputPartition]:
        if self.snapshot:
            return [WindowPartition(0, None, None)]
        return [WindowPartition(i + 1, w["start"], w["end"]) for i, w in enumerate(self.windows)]

    def read(self, partition: WindowPartition | None) -> Iterator[tuple]:
        if partition is None:  # no windows planned: nothing to fetch
            return
        page = 0
        while True:
            records = _fetch_page(self.transport, self.endpoint, partition, page, self.page_size, self.api_key)
            if not records:
                return
            for item, record in enumerate(records):
                payload = record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)
                yield (self.endpoint, partition.window_no, page, item, payload)
            page += 1


class PosApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PosApiReader(self.options)


def fetch(
    spark: SparkSession,
    endpoint: str,
    transport: str,
    windows: Sequence[dict] = (),
    snapshot: bool = False,
    page_size: int = 1000,
    api_key: str | None = None,
) -> DataFrame:
    """Records of one endpoint; ``windows`` are ``{"start", "end"}`` ISO texts (none: nothing fetched)."""
    spark.dataSource.register(PosApiSource)
    reader = (
        spark.read.format(SOURCE_NAME)
        .option("endpoint", endpoint)
        .option("transport", transport)
        .option("page_size", str(page_size))
        .option("snapshot", str(snapshot).lower())
        .option("windows", json.dumps(list(windows)))
    )
    if api_key:
        reader = reader.option("api_key", api_key)
    return reader.load()


def as_landed(records: DataFrame, fetch_id: int, extracted_at) -> DataFrame:
    """Fetched records in the landed shape ``(fetch_id, page_no, item_no, extracted_at, payload)``."""
    return records.select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"),
        "page_no",
        "item_no",
        F.lit(extracted_at).cast("timestamp_ntz").alias("extracted_at"),
        "payload",
    )


def window_list(windows: DataFrame, source: str = "laundry_system") -> list[dict]:
    """Planned windows of a source as request parameters (a handful of rows per run)."""
    rows = windows.where(F.col("source") == source).orderBy("window_no").select("window_start", "window_end").collect()
    return [{"start": r.window_start.isoformat(), "end": r.window_end.isoformat()} for r in rows]
