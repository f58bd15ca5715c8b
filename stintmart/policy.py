"""Thresholds, cut-off dates, labels and namespaces used by the mart.

Defaults are the values the detention standards and the published mart use.
They live in one frozen object so a caller can study, say, a 24-hour limit
without touching any builder.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


@dataclass(frozen=True)
class Policy:
    # Hold rooms are facility codes ending in this suffix, compared ignoring ASCII case.
    holdroom_suffix: str = "HOLD"
    # Usage is split on book-in at this instant.
    usage_split: datetime = datetime(2025, 1, 1)
    # The 72-hour waiver took effect at this instant; compared with book-out.
    waiver: datetime = datetime(2025, 6, 24)
    # Time limits, inclusive, in microseconds of wall-clock time.
    limit_12h: int = 12 * MICROS_PER_HOUR
    limit_72h: int = 72 * MICROS_PER_HOUR
    limit_7d: int = 7 * MICROS_PER_DAY
    limit_30d: int = 30 * MICROS_PER_DAY
    # Age bands, both strict: age < child_under, age > elderly_over.
    child_under: int = 18
    elderly_over: int = 70
    # Criminality values starting with this prefix count as non-criminal. The
    # meaning of the code is not documented by the publisher; it is a parameter.
    non_criminal_prefix: str = "1"
    # Arrest criminality values starting with this prefix count as a prior conviction.
    prior_conviction_prefix: str = "1"
    # Exact (case-sensitive) value of final_order_yes_no that counts as an order.
    final_order_value: str = "YES"
    # Provenance labels of a hold room's location.
    label_office: str = "office web scrape"
    label_research: str = "hold room research"
    label_incomplete: str = "Research Incomplete"
    # Name-based UUID namespaces: offices and research share one; hold rooms have their own.
    office_namespace: str = "12345678-1234-5678-1234-567812345678"
    research_namespace: str = "12345678-1234-5678-1234-567812345678"
    holdroom_namespace: str = "87654321-4321-6789-4321-678943216789"
    # Calendar window of the stint events, used by the daily occupancy series.
    series_start: str = "2023-10-01"
    series_end: str = "2025-12-31"
    # Instant at which open stints are measured.
    open_as_of: datetime = datetime(2026, 1, 1)


DEFAULT_POLICY = Policy()
