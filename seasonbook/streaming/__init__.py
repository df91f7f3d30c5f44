"""Structured Streaming jobs over pitching lines that land as files."""

from seasonbook.streaming.feed import FEED_SCHEMA, ingest_feed, running_era_by_year
from seasonbook.streaming.upsert import upsert_feed

__all__ = ["FEED_SCHEMA", "ingest_feed", "running_era_by_year", "upsert_feed"]
