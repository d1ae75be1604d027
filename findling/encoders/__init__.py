"""Text encoders that convert a text column to an embedding column."""
