"""litterlens: Spark jobs for geotagged photo reports of public waste bins.

Reports arrive as photos plus form metadata. The library validates and ingests
them, decodes each photo once to compute colour, brightness, contrast, edge and
tone features, labels every report clean / dirty / unknown with explainable
threshold rules, merges human corrections, and serves dashboard indicators,
classifier quality metrics, map markers, clusters and heat grids as ordinary
Spark DataFrames.

Every public operator is a lazy ``DataFrame -> DataFrame`` function or a
``Column`` expression; nothing is collected to the Spark driver except bounded
scalars (a handful of per-partition counts).
"""

__version__ = "0.1.0"

DEFAULT_AS_OF = "2025-09-28 12:00:00"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so the Python code that runs
    inside Spark tasks (photo decoding, name folding) reaches every worker
    without installing the package there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
