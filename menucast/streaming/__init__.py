"""Streaming jobs: late-ticket alerts, continuously merged weekly demand, sale-line quarantine."""
