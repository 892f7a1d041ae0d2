"""Stock moves, shelf positions and transfers between them."""
