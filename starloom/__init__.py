"""starloom: a Spark-native loader that turns raw CRM and ERP extracts into a validated star schema.

The library is a set of DataFrame operators (``starloom.operators``), column expressions
(``starloom.functions``), sources and sinks (``starloom.sources``), table-level jobs and reports
(``starloom.plans``) and continuous jobs (``starloom.streaming``).
"""

__version__ = "0.1.0"
