"""Spark batch jobs, reports, loads and data quality checks for lending, cards, clinics and retail."""

from cuadra.runtime.session import build_session
from cuadra.sources.extracts import Extracts
from cuadra.sources.questions import ask_sql
from cuadra.sources.store import PublishRefused, Store

__all__ = ["Extracts", "PublishRefused", "Store", "ask_sql", "build_session"]
