"""chipbook: daily derivatives-market statistics as Spark DataFrame jobs.

Landed exchange pages (put/call ratio pages and institutional positions
pages) become typed, keyed histories; stale and malformed pages are set
aside with a reason; histories are kept current by idempotent keyed
merges; and latest-value, snapshot and report queries read them.

Sub-packages:
  sources    reading the landing table and the stored tables
  functions  column expressions (text cleaning, lenient numbers, formats)
  operators  DataFrame-to-DataFrame steps of the extraction and reporting
  plans      whole batch jobs that write tables
  streaming  the incremental (Structured Streaming) form of those jobs
"""
