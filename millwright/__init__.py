"""Factory production analytics and change-data-capture ingestion on Spark.

The package turns dumps of factory machines, recipes and research state into
per-planet, per-item production and consumption figures, publishes them as
JSON snapshots and an append-only history, and keeps a partitioned,
catalogued table of the latest figure per record key up to date from a stream
of change events.

Layout:

- ``functions``: column-level helpers (rounding, record keys, recipe arrays).
- ``operators``: DataFrame-to-DataFrame transforms (rates, totals, research
  tiers, change-event parsing, validation, analytics).
- ``sources``: readers and writers (factory tables, change streams, snapshot
  documents, history and current-state tables, the catalog).
- ``plans``: composed batch jobs over a folder of input tables.
- ``streaming``: Structured Streaming jobs (change-stream upsert, snapshot
  cadence, history append).
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise the package's Python-side task functions (grouped pandas
    folds, streaming state functions) by value, so executors run them
    without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
