"""Revenue, reconciliation and monitoring reports over the order tables."""
