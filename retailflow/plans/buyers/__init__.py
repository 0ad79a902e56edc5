"""The product buyers report: views, materialization and incremental refresh."""
