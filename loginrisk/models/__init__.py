"""Models trained on login events and analyst verdicts."""
