"""A data-quality engine on Spark: profile any table, score it, advise and clean it."""

from cleanslate.config import DEFAULT, QualityConfig
from cleanslate.model import Table

__all__ = ["DEFAULT", "QualityConfig", "Table"]
