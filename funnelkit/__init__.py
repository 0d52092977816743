"""funnelkit: Spark-native cleaning and conversion analysis of online-ordering funnels.

The package turns a raw, messy event log from ordering apps into a cleaned table of
sessions in funnel order, audits every kind of defect it repairs or drops, and
computes conversion, drop-off, revenue and customer metrics from the cleaned
sessions. Every job is a composition of DataFrame operations on built-in Spark
functions, so Catalyst and the shuffle service do the heavy lifting at any scale.

Layout:
    functions/  column expressions (time-text parsing, funnel steps, ratios)
    sources/    readers, validating loaders and writers
    operators/  DataFrame -> DataFrame jobs (cleaning, audits, analytics)
    plans/      runnable jobs taking (spark, data_dir), plus reference SQL
    streaming/  Structured Streaming versions of the incremental jobs
"""

from funnelkit.schemas import DEFAULT_STEPS, LOG_COLUMNS

__all__ = ["DEFAULT_STEPS", "LOG_COLUMNS"]
