"""safeward: Spark jobs that clean, link, audit and report on hand-entered
patient-safety incident reports and their follow-up actions.

Sub-packages:

* ``sources``   -- declared schemas, validated loading and atomic table storage
* ``functions`` -- reusable column expressions (parsing, rounding, vocabularies)
* ``operators`` -- table-level transforms (cleaning, linking, duplicates, audits)
* ``plans``     -- the clean-table builds and the reports built on them
* ``streaming`` -- Structured Streaming intake of new reports and actions
"""

__version__ = "0.1.0"
