"""tidewater: DataFrame jobs for cleaning, reconciling and summarising tabular and
semi-structured data on Spark.

Workloads:

* readings   - air-quality readings: monthly and per-status means, keyed snapshots,
               range search, streaming upkeep of monthly means.
* countries  - reconciliation of reading country names against reference data.
* retail     - purchases, people and products: joins, counts, extremes with ties,
               XML documents and XPath, integrity checks and cascades.
* fsimage    - file-system image XML shredded into inode, block and edge tables,
               audits, tree walks and transactional loading.
* namespace  - a flat path namespace: listing, existence, bulk mkdir / create /
               rm / rmdir, path parts, nested-tree flattening and XML export.
* books      - book records in concatenated JSON and type-tagged CSV exports.

Every job is a plain function over DataFrames; the ``*_job`` functions take a
SparkSession and the folder that holds the input tables.
"""

__version__ = "0.1.0"
