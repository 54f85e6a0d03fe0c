"""effectlab: profile property-sale tables and predict sale prices with additive
group-effect models, as Spark DataFrame operators.

The workflow is clean -> split -> profile -> fit -> tune -> compare:

* ``sources``    read the raw sale table, delivered CSV files or their lines.
* ``functions``  column expressions: text trimming, number and date parsing,
                 week rounding, month labels, CSV tokenizing.
* ``operators``  DataFrame -> DataFrame building blocks: cleaning, the exact
                 stratified holdout, profiles, histograms, box plots, the
                 LOESS trend, effect models, the lambda sweep, leaderboards.
* ``plans``      the named jobs over a folder of tables.
* ``streaming``  incremental ingestion and a weekly mean kept up to date.
"""

__version__ = "0.1.0"
