"""Models trained on engagement curves, play counts and visits."""
