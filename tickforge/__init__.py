"""tickforge: market-tick candles and sentence search as Spark jobs.

The package turns raw JSON price ticks into event-time open/high/low/close
candles, flags large moves, merges results into stored tables, assigns and
decodes time-ordered 64-bit IDs, feeds a monitoring dashboard, and indexes
documents as sentence vectors for cosine search.  Every job is a Spark
DataFrame plan; Python runs only inside Arrow-batched tasks where the
built-in expressions cannot state the work (text encoders, per-block
vector scoring, writing named files).

Layout:
    functions/  column expressions (time parsing, ID bits, text, vectors)
    sources/    readers and decoders for the stored tables and raw feeds
    operators/  DataFrame -> DataFrame operators (candles, lateness, merge, ...)
    plans/      whole jobs over a folder of tables, one per report or job
    streaming/  Structured Streaming jobs sharing the operators above
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers inside the task.

    Executors then need no installed copy of the package, whatever their
    working directory or path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
