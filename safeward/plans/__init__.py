"""The clean-table builds (``pipeline``), reports (``reports``, ``scorecards``),
table-writing jobs (``store``), lazily composed tables of one data folder
(``workspace``) and the runnable jobs (``jobs``). Reference SQL in DuckDB's
dialect lives in ``sql``."""
