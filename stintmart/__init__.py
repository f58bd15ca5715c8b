"""stintmart: a Spark data mart of custody records and an office directory.

The library turns published detention stints, daily facility populations,
arrests, lookup tables and crawled office listing pages into a dimensional
mart (``raw_``, ``ref_``, ``fact_``, ``dim_`` tables) plus reports over it.

Every builder is a plain function from DataFrames to a DataFrame, so Catalyst
plans the whole job; the only Python that runs on executors is the HTML card
extractor (``sources.html_cards``) and the per-partition running totals
(``operators.running``).
"""

from stintmart.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
