"""DataFrame operators that tolerate heavy data skew on a key, timestamp or amount."""
