"""wardflow: Spark-native analytics for daily hospital bed-capacity returns.

The library turns landed capacity workbooks, weather responses and search-interest
responses into a star schema, audits its quality, enriches it with regional weather
and search signals, and computes occupancy views, rankings, week-over-week changes,
early warnings and forecasts. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans each job as a whole.

Subpackages:

* ``functions`` - column expressions (rates, flags, calendar rules, labels).
* ``sources``   - table loading, workbook cells, landed payloads, sinks.
* ``operators`` - star-schema builds, enrichment, views, analyses, quality checks.
* ``streaming`` - incremental jobs for weather payloads and fact rows.
* ``plans``     - ready-made jobs that read a folder of warehouse tables.
"""

__version__ = "0.1.0"
