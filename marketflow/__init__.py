"""marketflow: a Spark-native warehouse for shop event and change data.

The package turns raw client logs, database change records and side feeds
into clean facts, wide order and payment tables, windowed statistics and
dashboard answers.  Everything is expressed as DataFrame transformations so
Catalyst plans the work and the same code runs on a laptop or a large
cluster.

Layout:
    sources/    readers and parsers for the raw tables (log lines, change
                records, delimited visit actions, files and sinks)
    functions/  column expressions shared by the jobs (time, text, money)
    operators/  reusable table operators: windows, running state, event
                sequences, interval joins, late-data classification, cells
    plans/      the warehouse layers and reports built from the operators
    streaming/  Structured Streaming forms of the layered pipelines
    jobs/       one function per named job, taking (spark, tables_root)
"""

__version__ = "0.1.0"
