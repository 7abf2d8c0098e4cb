"""tidemesh: Spark jobs for unstructured coastal-model meshes.

The package turns raw coordinate and connectivity arrays into node, face and
time tables, checks keys and references, answers lon/lat box, polygon and
distance queries, keeps the current wave hindcast values per node and hour,
and summarises range-query timing runs.  Every job is a DataFrame plan that
Spark distributes; nothing is gathered on the Spark driver.

Layout:

* ``sources``   - table schemas, readers, writers and raw-array conversion
* ``functions`` - Column expressions: geometry, grid cells, scalars
* ``operators`` - reusable DataFrame steps (valid nodes, loaded faces, ...)
* ``plans``     - one function per query, taking ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
