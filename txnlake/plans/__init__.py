"""Business logic as DataFrame transformations. These functions do not modify any table."""
