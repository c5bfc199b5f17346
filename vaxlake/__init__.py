"""vaxlake: a Spark-native pipeline for a mother-and-child immunization registry.

It lands the registry's relational sources into a lake (in full or by high-water
mark), cleanses dates, ids, phone numbers, names, sex codes and weights with
native Spark expressions, publishes master, mapping, fact and date tables, and
records how many rows each run pulled and repaired.  On top of the published
tables it offers coverage, timeliness and data-quality reports and streaming
versions of the row-wise builders.
"""

__version__ = "0.1.0"
