"""Unit economics of online retail on Apache Spark."""

from marginloom.session import build_session
from marginloom.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
