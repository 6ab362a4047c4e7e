"""Table-level operators: each takes and returns DataFrames and runs distributed.

* ``cleaning``   -- MRN repair, time and date parsing, vocabularies, keyword categories
* ``linking``    -- patient and location back-fill from typed keys
* ``lifecycle``  -- reporting delay, action status, overdue class, orphan flags
* ``joins``      -- unique lookups, bounded broadcasts, NULL keys kept out of shuffles
* ``successor``  -- next greater id within a group, safe for hot groups
* ``duplicates`` -- duplicate marks and clusters without pair enumeration
* ``components`` -- connected components (large-star / small-star rounds)
* ``audits``     -- key, reference and vocabulary audits; patient record clusters
* ``sampling``   -- reproducible stratified sampling
* ``models``     -- text classifiers and the late-completion risk model
"""
