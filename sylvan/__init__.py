"""sylvan: forest carbon stocks and fluxes from field-survey tables, on Spark.

The library turns repeated tree censuses, litter-trap collections, root cores and
soil pits into carbon per area for every site and plot in one distributed job.

Layout:

* ``sources``   fixed input schemas, raw-file readers, partitioned ingest and site slices
* ``functions`` column expressions (status classes, taxon words, fractional days, safe division)
* ``operators`` reusable DataFrame operators (strict and skipping aggregates, first row per key,
  exact medians, daily spines and interval expansion, the tree-panel repair fold)
* ``plans``     the four pipelines (trees, litter, roots, soil) and the site summary
* ``streaming`` continuous ingest and incrementally maintained litter rates
* ``jobs``      one entry point per published result, each taking ``(spark, root)``
"""

__version__ = "0.1.0"
