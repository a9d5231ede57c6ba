"""kpiforge: multi-channel sales KPIs on Apache Spark.

The library turns delivered finance extracts (daily sales lines per channel,
price band and day) into a typed fact, a daily KPI cube with the company total
and overlapping reporting groups, and the reports, comparisons, differences,
board views, audits and exports built on it. Every function takes and returns
Spark DataFrames; no data set is collected to the driver, only single values.
"""

__version__ = "0.1.0"
