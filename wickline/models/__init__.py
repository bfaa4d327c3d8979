"""Models trained on bars, and similarity search over bars."""
