"""Person and household features, and their fitted preprocessing state."""
