"""Sales, production, inventory and cash analytics for a manufacturer, as PySpark jobs over a star schema."""

from starledger.session import build_session
from starledger.star import Source, Star

__all__ = ["Source", "Star", "build_session"]
