"""Disease surveillance on Spark: ingest case, illness and weather feeds, aggregate them by week and build reports."""

from epitally.session import build_session
from epitally.store import Store
from epitally.study import STUDY, Study

__all__ = ["STUDY", "Store", "Study", "build_session"]
