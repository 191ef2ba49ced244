"""Current state and history of the user table."""
