"""linkrank: PageRank and link-graph analytics over knowledge-base link dumps, on Spark.

The package reads N-Triples link dumps (plain or bzip2 text, or a table of lines),
validates and parses them into a bag of links, profiles the link graph, ranks its
pages with damped PageRank, applies link change feeds (batch and streaming), and
parses and summarises run reports.  Every job is a composition of DataFrame
operations; the caller owns the session and the paths.

Layout:
    functions/  column expressions (line validation, splitting, report text)
    sources/    readers and writers (tables, text dumps, sinks)
    operators/  DataFrame -> DataFrame building blocks (graph, ranking, changes)
    plans/      end-to-end jobs over a folder of tables
    streaming/  Structured Streaming jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
