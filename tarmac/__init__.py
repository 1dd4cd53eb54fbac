"""tarmac: batch and streaming analytics for road-sensor traffic and flight delay data on Spark.

The library is a set of ``DataFrame -> DataFrame`` transforms (``tarmac.functions``,
``tarmac.operators``), readers and writers (``tarmac.sources``), jobs that wire them into
reports (``tarmac.plans``) and incremental jobs (``tarmac.streaming``). Every job takes the
folder holding its input tables as an argument and returns a lazy DataFrame, so Spark's
optimizer plans the whole pipeline.
"""

__version__ = "0.1.0"
