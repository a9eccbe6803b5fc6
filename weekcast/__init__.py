"""Weekly demand forecasting from raw order lines, on Apache Spark."""

from weekcast.session import build_session
from weekcast.settings import Settings

__all__ = ["Settings", "build_session"]
