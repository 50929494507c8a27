"""End-to-end jobs: each takes DataFrames (or a store path) and returns a DataFrame.

* :mod:`.statistics` -- monthly statistics files: parsing, totals, tracker, reports.
* :mod:`.grid` -- daily grid responses: hourly tables, monthly energy, tracker, reports.
* :mod:`.units` -- per-unit readings: monthly energy, trailing totals, coverage.
* :mod:`.trackers` -- blending and comparing sources.
* :mod:`.incremental` -- hourly cache, monthly snapshot and merge jobs that keep state.
"""
