"""Win/loss prediction for a team's games."""
