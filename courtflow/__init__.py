"""courtflow: landed basketball data to clean tables and a shot warehouse, on Spark.

Modules:

* ``sources``: landed pages and their two table functions (``pages``,
  ``html``), file sources and sinks (``feeds``), versioned table storage
  (``store``);
* ``functions``: column expressions for cleaning, parsing and folding;
* ``operators``: ids and merges (``merge``), name matching (``matching``);
* ``plans``: staging, warehouse, page extraction, lookups by name, reports;
* ``streaming``: shot staging, match upserts and injury history as streams;
* ``jobs``: one runnable job per query, taking a session and an input folder.
"""
