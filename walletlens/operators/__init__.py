"""DataFrame-to-DataFrame operators for trends, cohorts, RFM and data quality."""
