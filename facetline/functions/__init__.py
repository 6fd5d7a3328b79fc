"""Column helpers: tolerant casts, masks, JSON access, labels and time."""
