"""tillsight: customer analytics for retail invoice lines on Apache Spark.

Sources read and clean invoice lines; operators compute sales profiles, RFM
segments, lifetime value, churn and purchase models, basket rules, cohorts,
group statistics, targeting tables and brief audits; plans run them as jobs
over a data folder; streaming keeps ingest and per-customer state current.
"""
