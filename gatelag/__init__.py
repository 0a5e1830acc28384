"""Flight-delay analytics on Spark: from raw API responses to a warehouse, reports and forecasts."""

from gatelag.session import build_session, configure

__all__ = ["build_session", "configure"]
__version__ = "0.1.0"
