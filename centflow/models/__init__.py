"""Models trained on orders and purchases and persisted for later inference."""
