"""Spark jobs for a daily food-price and search-interest panel.

The package turns raw price workbook cells and search-index CSV rows into a
gap-free price panel, a scaled search signal, day-over-day price shocks and
the analytics built on them (lag profiles, correlations, summaries). Every
step is a lazy ``DataFrame -> DataFrame`` function, so a caller can compose,
inspect (``explain``) and write the results with plain Spark.
"""

from panelshock.config import ALLOWED_ITEMS, MAX_LAG

__all__ = ["ALLOWED_ITEMS", "MAX_LAG"]
