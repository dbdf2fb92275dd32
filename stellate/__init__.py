"""stellate: incident analytics on Spark.

Cleans raw incident reports, models them as a star schema (calendar, code and
name dimensions, an incident fact, slot bridges and worst-incident summaries)
and computes dashboard measures for any selection of place, time, group or
category. Every step is a DataFrame function built from Spark built-ins.
"""

__version__ = "0.1.0"
