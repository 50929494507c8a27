"""gridtrack: renewable-generation tracking as composable Spark DataFrame jobs.

The package turns three kinds of landed raw input into monthly energy per
technology, trailing annual totals and a straight-line target path:

* ``statistics_lines`` -- monthly statistics files, one row per text line;
* ``grid_responses`` -- daily JSON responses of a grid operator's service;
* ``unit_generation`` -- per-unit power readings at quarter-hour resolution.

Sub-packages:

* :mod:`gridtrack.functions` -- Column expressions (parsing, recoding, periods).
* :mod:`gridtrack.sources` -- readers of the landed tables and the stores the
  incremental jobs keep (hourly cache, monthly snapshot, merged readings).
* :mod:`gridtrack.operators` -- DataFrame -> DataFrame building blocks
  (strict and lenient sums, trailing windows, target paths, reshaping).
* :mod:`gridtrack.plans` -- end-to-end jobs (trackers, reports, refreshes).
* :mod:`gridtrack.streaming` -- Structured Streaming versions of the refreshes.
"""

__all__ = ["config"]
