"""scanflow: radiology workflow analytics on Apache Spark.

The library loads the imaging tables of a radiology information system
(patients, departments, procedures, orders, exams, the exam update feed and
raw exam export files), checks them against their declared rules, and
reports on waits, turnaround, percentile outliers, service-level breaches,
cancellation and no-show rates, volumes and procedure mix.

Every report is a function from DataFrames to a lazy DataFrame, so Catalyst
plans the whole job: filters reach the Parquet scan, only needed columns are
read, dimension tables are broadcast after a size check and facts are joined
with shuffles on their keys.
"""

__version__ = "0.1.0"
