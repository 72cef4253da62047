"""tillroll: turn raw retail receipts, landed CSV files and small measurement
sets into analysis-ready tables with Spark.

Sub-packages:

* ``sources``   - readers for stored tables and for a landing area of CSV files.
* ``functions`` - column expressions (cleaning, naming rules, time and age).
* ``operators`` - DataFrame -> DataFrame building blocks (joins, imputation
  levels, header handling, model fitting and neighbour search).
* ``plans``     - whole jobs that read a table folder and return a result,
  writing tables or files where the job calls for it.
* ``streaming`` - Structured Streaming versions of the loaders.
"""

__version__ = "0.1.0"
