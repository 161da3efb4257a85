"""Column expressions: cleaning, parsing and the closed-form distribution helpers used by the tests."""
