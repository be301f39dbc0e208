"""sheetlens: profiling and cleaning of uploaded sheets and tables on Apache Spark.

Operators take and return DataFrames; see ``sheetlens.operators`` for the
profile, cleaning, correlation, chart and paging views, ``sheetlens.sources``
for CSV and workbook reading and writing, ``sheetlens.streaming`` for results
kept current as rows arrive, and ``sheetlens.plans`` for named jobs over a
folder of tables.
"""

__version__ = "0.1.0"
