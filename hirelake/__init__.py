"""hirelake: a Spark-native job-postings lake.

It lands search responses and page files, cleans postings, loads each posting
once into a stored table, and answers the dashboard and data-quality questions
over the stored postings. Every operator is a DataFrame function built from
Spark's own expressions, so Catalyst plans it and the work scales out.
"""

__version__ = "0.1.0"
