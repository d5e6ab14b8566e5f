"""Data-quality checks, cleaning and churn analytics for customer and transaction tables."""

from churnsift.session import build_session
from churnsift.settings import Settings

__all__ = ["Settings", "build_session"]
