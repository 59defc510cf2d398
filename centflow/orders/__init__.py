"""Jobs that ingest orders, convert their currency and load them into the target table."""
