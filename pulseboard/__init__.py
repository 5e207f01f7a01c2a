"""pulseboard: engagement analytics on Spark.

Turns raw exports of posts, reactions and user profiles into reliable
reporting tables.  Every operator is a plain ``DataFrame -> DataFrame``
function (compose them with ``df.transform``); the ``plans`` package wires
them into the reports and jobs a data team runs, reading tables from a
folder of Parquet files.
"""

__version__ = "0.1.0"
