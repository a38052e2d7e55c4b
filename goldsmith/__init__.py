"""Medallion analytics on Spark: raw tables to checked marts, KPIs and measures."""
