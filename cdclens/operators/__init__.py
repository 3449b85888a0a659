"""DataFrame operators: decoding, counting, relation index and key ranges."""
