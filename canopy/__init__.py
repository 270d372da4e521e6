"""canopy: five-class classification of wide numeric tables on Apache Spark.

The library ingests raw ``;``-separated feature and label lines, validates and
pairs them, reduces the features with PCA, trains depth-limited decision trees
(multiclass, one-vs-rest and a priority-override ensemble of rare-class
specialists), scores unlabeled lines and reports evaluation metrics -- all as
Spark DataFrame / ML Pipeline jobs.

Sub-packages:

* ``canopy.sources``   -- reading named tables, raw line handling, CSV/Parquet I/O
* ``canopy.functions`` -- column expressions (served class, binary labels, line checks)
* ``canopy.operators`` -- reusable DataFrame operators (metrics, PCA, trees, score log)
* ``canopy.plans``     -- end-to-end jobs, each a function of ``(spark, tables_dir)``
* ``canopy.streaming`` -- Structured Streaming versions of ingestion and scoring
"""

__version__ = "0.3.0"
