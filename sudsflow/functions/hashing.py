"""Content hashes used as idempotency keys and override fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def fingerprint(*parts: Column) -> Column:
    """MD5 of the parts joined by '|', NULL parts skipped together with their separator."""
    return F.md5(F.concat_ws("|", *parts))
