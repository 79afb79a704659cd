"""Column expressions shared by the jobs: text parsing, seeded hashing, one-hot decoding."""
