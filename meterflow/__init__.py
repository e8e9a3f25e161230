"""Load, validate and analyse 15-minute electricity-meter data with Spark."""

from meterflow.schedule import Schedule
from meterflow.session import build_session

__all__ = ["Schedule", "build_session"]
