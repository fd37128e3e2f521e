"""provender: supply-chain analytics on Spark DataFrames.

Builds an enriched invoice fact, a gap-filled daily inventory position and an
item master from distribution-centre feeds, plus the reusable operators behind
them (as-of carry-forward, week-to-date repair, latest-row pricing) and
streaming, quality and demand jobs over the same tables.
"""

from provender.config import Settings

__all__ = ["Settings"]
