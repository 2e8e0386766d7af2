"""campuslens: learning-analytics reporting on Apache Spark.

Reports classify each student's progress in each course, summarise courses
daily, weekly and at the end of term, count program retention, drops,
graduations and on-time progress, reshape executive targets, merge ticket
feeds, audit the column dictionary and prepare enrolment features for
Spark ML.  Every report is a lazy DataFrame plan over the warehouse tables;
job functions in :mod:`campuslens.jobs` write the results.
"""

from campuslens.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
