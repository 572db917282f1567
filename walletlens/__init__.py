"""walletlens: trend, cohort-retention and RFM analytics for wallet payments on Spark."""

__version__ = "0.1.0"
