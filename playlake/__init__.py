"""playlake: video-on-demand play analytics on Spark.

Plays arrive as CSV and XML files and as JSON messages on a topic. They are
cleaned, enriched from lookup tables, staged into a partitioned ORC lake,
promoted into a main table, and summarised by reports. Every transform is a
DataFrame -> DataFrame function built from Spark's own functions so the same
code serves batch jobs and Structured Streaming.

Layout:
    functions/  column expressions (field typing, key normalisation, UTC time)
    sources/    readers for feeds, messages, lookups and tables
    operators/  DataFrame transforms: cleaning, enrichment, reports, analytics
    sinks/      the lake: staging, promotion, marks and report snapshots
    streaming/  Structured Streaming ingest and streaming aggregates
    plans/      runnable jobs that take (spark, tables_dir)
"""

__version__ = "0.1.0"
