"""Plain SQL statements of what the book's jobs compute, one module for each module of jobs.

Each statement runs in DuckDB over the extracts registered as views under their table names, with the book's settings
written in (forecast date 2027-01-07, valuation date 2026-12-31, padded source ``tpa_feed``, excluded carrier ``cr09``,
experience from 2019-01-01). They follow the definitions, not the Spark plans, and the tests compare the two.
"""
