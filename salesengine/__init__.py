"""Spark-native cleaning and analysis of pharmaceutical sales transactions.

The package is a set of plain functions from DataFrame to DataFrame built on
built-in Spark SQL expressions:

* ``functions``  - column expressions: exact money sums and ratios, rounding
  modes, seeded hash draws, lenient text parsing, calendar labels.
* ``operators``  - profiling, cleaning, the revenue analyses, chart tables,
  approximate statistics and table augmentation.
* ``sources``    - reading and writing the sale tables and the text export.
* ``plans``      - end-to-end jobs that read the tables from a folder and run
  one operator or a whole cleaning pipeline.
* ``streaming``  - Structured Streaming versions of the load and the totals.
"""

__version__ = "0.1.0"
