"""Runnable jobs of (spark, export folder), the nightly build, reports and ML runs,
with the reference SQL that states the exact result of each SQL-expressible job."""
