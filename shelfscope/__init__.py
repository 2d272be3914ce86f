"""shelfscope: retail vendor performance analytics on Spark.

Turns vendor drop-zone exports (wide CSV/JSON files whose headers pack metric,
unit and period together, numbers stored as formatted text) into clean fact
tables, then grades, compares, ranks and audits them.  Every operator is a
``DataFrame -> DataFrame`` function; nothing collects fact rows to the driver.
"""

__version__ = "0.1.0"
