"""tripframe: trip-record analytics on Spark DataFrames.

The library loads and cleans taxi trip files, expands each trip into the clock hours it
touches and builds the monthly tip-ratio report and the hourly profile report, directly or
through a staged CSV copy of the clean trips. Every operator is a function from DataFrames to
a DataFrame built from Spark's own expressions, so Catalyst plans the whole query.

Layout:
    functions/  column expressions (time labels, hour sequences, ratios, line parsing)
    sources/    readers and writers (Parquet trip files, staged CSV text, report sinks)
    operators/  DataFrame -> DataFrame building blocks (cleaning, expansion, aggregation)
    plans/      runnable queries and jobs taking (spark, data_dir)
    streaming/  Structured Streaming versions of the cleaning and reports
"""

from tripframe.config import DEFAULT_PERIOD, N_ZONES, Period

__all__ = ["DEFAULT_PERIOD", "N_ZONES", "Period"]
