"""Job definitions that apply operators to stored tables.

Each job is a function ``job(spark, source, **options)`` that returns its main result. ``source`` is
a directory of ``<table>.parquet`` tables. The common options are:

``output``
    The directory for the job's output tables. Defaults to a scratch location.
``warehouse``
    The warehouse directory that the job may modify. If omitted, the job performs a dry run on a copy
    of the warehouse tables under ``source``.
``as_of``
    The latest valid event date for a loss.

The ``sql`` directory contains independent reference implementations of most jobs, used by the tests.
"""
