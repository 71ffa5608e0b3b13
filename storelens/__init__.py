"""Store performance analytics on Spark: sales, labour and stock loss for a chain of stores."""

from storelens.schema import Star
from storelens.session import build_session
from storelens.sources.tables import read_star

__all__ = ["Star", "build_session", "read_star"]
