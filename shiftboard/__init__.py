"""shiftboard: daily contact-centre agent performance on Spark.

The package turns raw contact-centre exports (hours sheets, activity tallies,
mail, satisfaction surveys, quality evaluations, closed cases and monthly call
statistics sheets) into one wide daily row per rostered agent, and profiles the
raw tables for data quality.  Everything is expressed with the DataFrame API so
that Catalyst plans it and the work scales out with the data.

Layout:
  functions/  column expressions (key clean-up, dates, durations, text repair)
  operators/  DataFrame -> DataFrame building blocks (aggregation, joins,
              reshaping, ordering, profiling)
  sources/    readers for the raw tables and workbooks, snapshot and CSV sinks
  plans/      the feeds, the daily report and the data-quality jobs
  streaming/  incremental versions of the feeds and the report
"""

__version__ = "0.1.0"
