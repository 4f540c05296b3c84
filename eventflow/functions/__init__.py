"""Column expressions: action codes, de-duplication keys, tokens, integers, text decoding."""
