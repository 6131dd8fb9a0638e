"""The price audit and the buyer quote workflows that precede and follow it."""
