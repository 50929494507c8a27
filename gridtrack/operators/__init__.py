"""DataFrame -> DataFrame building blocks shared by the jobs in :mod:`gridtrack.plans`.

Every operator takes ``keys``, the columns that tell one series from another
(a file, a zone, an area). Windows are always partitioned by those keys, so
many series run in parallel and no window collapses into one partition.
"""
