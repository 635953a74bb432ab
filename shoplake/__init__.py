"""shoplake: batch and streaming data jobs for an online shop, built on PySpark."""
