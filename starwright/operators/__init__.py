"""Generic warehouse operators; they know nothing about orders or products."""
