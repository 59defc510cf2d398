"""The purchases data mart: expected contents, reconciliation and maintenance."""
