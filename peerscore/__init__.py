"""peerscore: rate entities against their peers with Spark DataFrames.

The package turns raw match logs (CSV lines or stored web pages) into clean
observations, per-entity totals and rates, league-relative z-scores,
percentiles, a weighted score and a rank, and publishes the results as
versioned Parquet tables. Every operator is a ``DataFrame -> DataFrame``
function; the football goalkeeper model in :mod:`peerscore.preset` is the
shipped configuration.
"""

__version__ = "0.1.0"
