"""Trip validation and cleaning. The fare job and the demand job apply different rules."""
