"""Spark jobs for a retail loyalty program and a school's peer review system."""

from tillmark.reading import Reading
from tillmark.session import build_session
from tillmark.sources.warehouse import Warehouse

__all__ = ["Reading", "Warehouse", "build_session"]
