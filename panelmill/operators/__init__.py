"""Schema-agnostic DataFrame operators that take their target columns as arguments."""
