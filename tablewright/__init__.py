"""Relational reports, bulk changes and table maintenance as Spark jobs."""

from tablewright.session import get_session

__all__ = ["get_session"]
