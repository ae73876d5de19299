"""Heartbeats with pseudonyms in place of users, projects and files.

A pseudonym is the HMAC-SHA256 of a value under a secret key, built from Spark's own
hash function.  Equal values have equal pseudonyms, so counts and joins still work, and
without the secret a guessed name can't be confirmed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64      # of SHA-256


def pseudonym(value: Column, kind: str, secret: bytes) -> Column:
    """HMAC-SHA256 of ``kind`` and the value's text, in hex; null for null."""
    if len(secret) > BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(BLOCK_BYTES, b"\0"))) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def anonymize_heartbeats(h: DataFrame, secret: bytes) -> DataFrame:
    """One row per heartbeat without any original id, name, path, branch or machine."""
    return h.select(pseudonym(F.col("user_id"), "user", secret).alias("user_key"),
                    pseudonym(F.col("project"), "project", secret).alias("project_key"),
                    pseudonym(F.col("entity"), "entity", secret).alias("entity_key"),
                    "ts", "type", "category", "language", "is_write", "lines")
