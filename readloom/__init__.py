"""Analytics and table maintenance for a social reading platform, on Apache Spark."""

from readloom.session import build_session
from readloom.sources.platform import Platform
from readloom.sources.store import TableStore

__all__ = ["Platform", "TableStore", "build_session"]
